"""What corrections achieve: each corrected timesheet against the version it replaces."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.functions import rules
from rowaudit.plans.incremental import existing_versions, upload_versions, version_order
from rowaudit.plans.uploads import loaded_rows
from rowaudit.sources.storage import output_dir, write_table, write_tables
from rowaudit.sources.tables import TIMESHEETS, UPLOAD_LINES, UPLOADS, VALID_CAMPUSES, read_table

RESOLVED, REMAINING, INTRODUCED = "resolved", "remaining", "introduced"


def correction_effects(stored: DataFrame, uploaded: DataFrame, campuses: DataFrame) -> DataFrame:
    """``(record_id, check_name, outcome, upload_id, line_no)`` for each check that the old or new version fails.

    ``stored`` and ``uploaded`` are versions of records. Every version is checked where it is
    read and carries only the names of the checks it fails, so one aggregate per record_id can
    keep the latest stored version beside the newest one of all. Records whose newest version
    was not uploaded, or that are not stored, are not corrections.
    """
    failed = F.array_compact(F.array(*[F.when(rules.flag(c.fails()), F.lit(c.name)) for c in preset.CHECKS if c.fails is not None]))
    versions = preset.with_campus_flag(stored.unionByName(uploaded).where(F.col("record_id").isNotNull()), campuses)
    versions = versions.withColumn("failed", failed)
    old = F.max(F.when(F.col("source") == "existing", F.struct("event_time", "row_id", "failed")))
    new = F.max(F.struct(*version_order(), "source", "upload_id", "line_no", "failed"))
    pairs = versions.groupBy("record_id").agg(old.alias("old"), new.alias("new")).where(
        F.col("old").isNotNull() & (F.col("new.source") == "upload"))
    each = pairs.select("record_id", "old", "new", F.explode(F.array_union("old.failed", "new.failed")).alias("check_name"))
    before, after = F.array_contains("old.failed", F.col("check_name")), F.array_contains("new.failed", F.col("check_name"))
    outcome = F.when(~after, F.lit(RESOLVED)).when(before, F.lit(REMAINING)).otherwise(F.lit(INTRODUCED))
    return each.select("record_id", "check_name", outcome.alias("outcome"), "new.upload_id", "new.line_no")


def correction_effects_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole correction job: which defects corrections resolved, left or made.

    Stores the defects to send back with the file and sender they came from, and the totals
    per check and outcome.
    """
    out = output_dir(spark, "correction_effects")
    effects = write_table(correction_effects(
        existing_versions(read_table(spark, tables_dir, TIMESHEETS)),
        upload_versions(loaded_rows(read_table(spark, tables_dir, UPLOAD_LINES))),
        read_table(spark, tables_dir, VALID_CAMPUSES)), os.path.join(out, "effects"))
    senders = read_table(spark, tables_dir, UPLOADS).select("upload_id", "file_name", "campus", "uploaded_by")
    write_tables([
        (effects.where(F.col("outcome") != RESOLVED).join(senders, "upload_id", "left"), os.path.join(out, "to_send_back")),
        (effects.groupBy("check_name", "outcome").agg(F.count(F.lit(1)).alias("records")), os.path.join(out, "totals"))])
    return effects
