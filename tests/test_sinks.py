"""Written outputs: the headered CSV, the stored table and the result documents."""

import glob
import json
import os

from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.plans import audit, expectations
from rowaudit.sources import upload_csv
from rowaudit.sources.storage import output_dir

from tables_and_rows import ODD, SF


def _csv_parts(spark):
    path = os.path.join(output_dir(spark, "export"), "timesheets_csv")
    local = path[len("file:"):] if path.startswith("file:") else path
    return sorted(glob.glob(os.path.join(local, "part-*")))


def test_export_is_one_headered_csv_that_reads_back(spark):
    lines = audit.export_timesheets_csv(spark, ODD)
    parts = _csv_parts(spark)
    text = []
    for p in parts:
        with open(p, encoding="utf-8", newline="") as fh:
            text.extend(fh.read().split("\n")[:-1])
    assert text[0] == ",".join(preset.TIMESHEET_COLUMNS)
    assert text.count(text[0]) == len(parts)
    text = text[:1] + [line for line in text if line != text[0]]
    returned = [r.line for r in lines.collect()]
    assert sorted(text[1:]) == sorted(returned)
    # Reading the lines back with the upload parser restores every text value.
    df = spark.createDataFrame([(1, i, t) for i, t in enumerate(text)], "upload_id long, line_no int, line string")
    df = df.withColumn("received_at", F.current_timestamp())
    back = upload_csv.text_rows(upload_csv.parse(df))
    ts = spark.read.parquet(f"{ODD}/timesheets.parquet")
    text_cols = [c for c in preset.TIMESHEET_COLUMNS if c not in preset.NUMERIC_COLUMNS]
    want = ts.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text_cols])
    got = back.select(*text_cols)
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_stored_table_is_replaced_not_appended(spark):
    first = audit.overwrite_load_timesheets(spark, SF)
    second = audit.overwrite_load_timesheets(spark, SF)
    source = spark.read.parquet(f"{SF}/timesheets.parquet")
    assert second.count() == source.count()
    assert second.schema == source.schema
    assert second.exceptAll(source).count() == 0


def test_result_documents_are_written(spark):
    expectations.write_suite_results_json(spark, SF)
    path = os.path.join(output_dir(spark, "suite_results"), "documents")
    stored = spark.read.text(path).collect()
    assert {r.suite_name for r in stored} == {"timesheet_core", "roster_basics", "hours_only"}
    for r in stored:
        doc = json.loads(r.value)
        assert set(doc) == {"success", "row_count", "results"}
        assert all("metrics" in x and "mostly" in x for x in doc["results"])


def test_sql_audit_counts_equal_stored_outputs(spark):
    counts = {r.check_name: r.failing_rows for r in audit.sql_audit_run(spark, SF).collect()}
    root = os.path.join(output_dir(spark, "sql_audit"), "checks")
    for name, n in counts.items():
        assert spark.read.parquet(os.path.join(root, name)).count() == n


def test_quarantine_splits_every_row_once(spark):
    from rowaudit.plans import checks
    held = checks.quarantine_blockers(spark, ODD)
    out = output_dir(spark, "quarantine")
    released = spark.read.parquet(os.path.join(out, "released"))
    source = spark.read.parquet(f"{ODD}/timesheets.parquet")
    assert held.count() + released.count() == source.count()
    assert released.schema == source.schema
    both = held.select("row_id").unionByName(released.select("row_id"))
    assert both.distinct().count() == source.select("row_id").distinct().count()


def test_foreign_folders_are_never_replaced(spark, scratch):
    import pytest as _pytest
    from rowaudit.sources.storage import write_table
    foreign = os.path.join(scratch, "not_ours")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "keep.txt"), "w") as fh:
        fh.write("data someone else owns")  # made up for the test
    df = spark.range(3)
    with _pytest.raises(RuntimeError, match="not written by rowaudit"):
        write_table(df, foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))
    ours = os.path.join(scratch, "ours")
    write_table(df, ours)
    assert write_table(spark.range(5), ours).count() == 5
    aborted = os.path.join(scratch, "aborted")
    os.makedirs(os.path.join(aborted, "_temporary"))
    assert write_table(df, aborted).count() == 3
