"""Load headered CSV files of timesheets as the stored table that reports and checks read."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.sources.csv_files import normalize, read_csv_table
from rowaudit.sources.storage import write_table


def load_timesheet_csv(spark: SparkSession, csv_paths: Sequence[str], target: str) -> DataFrame:
    """Replace the timesheet table at ``target`` with the rows of ``csv_paths`` and return it.

    Each path is a file or a folder of files with one layout; columns bind by name, so layouts
    may differ between paths. Fields may hold line breaks. A missing column or a malformed number stops the
    load and leaves no new table. Rows are numbered in file order and belong to no upload.
    """
    parts = [read_csv_table(spark, path, preset.TIMESHEET_COLUMNS, multi_line=True) for path in csv_paths]
    rows = normalize(reduce(DataFrame.unionAll, parts), preset.NUMERIC_COLUMNS, ["campus"])
    return write_table(rows.select(F.monotonically_increasing_id().alias("row_id"), "*",
                                   F.lit(None).cast("long").alias("upload_id"),
                                   F.current_timestamp().alias("loaded_at")), target)
