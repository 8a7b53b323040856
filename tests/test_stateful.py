"""Jobs with state: clusters, upserts, resumable validation and streams that stop and restart."""

import os
import shutil
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.plans import incremental, records, uploads
from rowaudit.sources.tables import read_table
from rowaudit.streaming import jobs as streaming

from tables_and_rows import ODD, SF, SF_SMALL


def union_find_clusters(tables_dir):
    ts = pd.read_parquet(f"{tables_dir}/timesheets.parquet")
    parent = {r: r for r in ts.row_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for _, grp in ts[ts.record_id.notna()].groupby("record_id"):
        ids = list(grp.row_id)
        for x in ids[1:]:
            union(ids[0], x)
    ok = ts.employee_id.notna() & ts.pay_period_end.notna() & ts.hours_worked.notna()
    for _, grp in ts[ok].groupby(["employee_id", "pay_period_end", "hours_worked"]):
        ids = list(grp.row_id)
        for x in ids[1:]:
            union(ids[0], x)
    comp = pd.Series({r: find(r) for r in parent})
    sizes = comp.value_counts()
    return {r: (c, int(sizes[c])) for r, c in comp.items() if sizes[c] >= 2}


@pytest.mark.parametrize("tables_dir", [SF, ODD], ids=["sf0.01", "odd"])
def test_duplicate_clusters_match_union_find(spark, tables_dir):
    want = union_find_clusters(tables_dir)
    got = {r.row_id: (r.cluster_id, r.cluster_size) for r in records.duplicate_clusters(spark, tables_dir).collect()}
    assert got == want


def test_chains_longer_than_one_round(spark):
    # Made-up edges forming one long chain: node i links to node i + 1 through key k<i>.
    n = 200
    edges = [(i, f"k{i}") for i in range(n)] + [(i + 1, f"k{i}") for i in range(n)]
    df = spark.createDataFrame(edges, "node long, key string")
    from rowaudit.operators import graph
    got = graph.clusters(df).collect()
    assert len(got) == n + 1
    assert {r.cluster_id for r in got} == {0}
    assert {r.cluster_size for r in got} == {n + 1}


def _micros(ts):
    return (ts - pd.Timestamp("1970-01-01", tz="UTC")) // pd.Timedelta(microseconds=1)


def brute_upsert(tables_dir, loaded):
    ts = pd.read_parquet(f"{tables_dir}/timesheets.parquet")
    ex = pd.DataFrame({"record_id": ts.record_id, "source": "existing", "row_id": ts.row_id,
                       "upload_id": ts.upload_id, "line_no": None,
                       "t": _micros(ts.loaded_at), "rank": 0, "seq": ts.row_id,
                       "hours_worked": ts.hours_worked, "calculated_pay": ts.calculated_pay})
    up = pd.DataFrame({"record_id": loaded.record_id, "source": "upload", "row_id": None,
                       "upload_id": loaded.upload_id, "line_no": loaded.line_no,
                       "t": _micros(loaded.received_at), "rank": 1, "seq": loaded.line_no,
                       "hours_worked": loaded.hours_worked, "calculated_pay": loaded.calculated_pay})
    both = pd.concat([ex, up])
    both = both[both.record_id.notna()]
    both = both.sort_values(["record_id", "t", "rank", "upload_id", "seq"])
    return both.groupby("record_id").tail(1)


def test_upsert_keeps_the_newest_version_and_is_idempotent(spark):
    loaded = uploads.timesheet_upload_ingest(spark, SF).toPandas()
    loaded["received_at"] = pd.to_datetime(loaded.received_at).dt.tz_localize("UTC")
    want = brute_upsert(SF, loaded)
    first = incremental.incremental_upsert(spark, SF).toPandas()
    again = incremental.incremental_upsert(spark, SF).toPandas()
    assert len(first) == len(want) == first.record_id.nunique()
    merged = first.merge(want, on="record_id", suffixes=("", "_want"))
    assert (merged.source == merged.source_want).all()
    assert (merged.upload_id == merged.upload_id_want).all()
    key = ["record_id", "source", "upload_id", "line_no", "row_id"]
    assert first.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))


def test_resumable_validation_resumes_without_repeats(spark, scratch):
    lines = read_table(spark, SF, "upload_lines")
    campuses = read_table(spark, SF, "valid_campuses")
    whole = os.path.join(scratch, "whole")
    stopped = os.path.join(scratch, "stopped")
    once = sorted(tuple(r) for r in incremental.validate_files_resumably(spark, lines, campuses, whole, 3).collect())
    incremental.validate_files_resumably(spark, lines, campuses, stopped, 3, max_batches=1)
    resumed = incremental.validate_files_resumably(spark, lines, campuses, stopped, 2)
    assert sorted(tuple(r) for r in resumed.collect()) == once
    per_file = resumed.groupBy("upload_id").count().collect()
    assert {r["count"] for r in per_file} == {8}
    accepted = {r.upload_id for r in uploads.timesheet_upload_ingest(spark, SF).select("upload_id").distinct().collect()}
    assert {r.upload_id for r in per_file} == accepted


def test_files_stored_late_are_validated(spark, scratch):
    """Made-up files with one row each; the file of 7 January is stored after later ones were logged."""
    header, row = ",".join(preset.TIMESHEET_COLUMNS), "TS-{},E,N,C,D,2026-01-01,50,10,500,Approved,2026-01-02,2026-01-03,S"
    bad = row.replace(",50,", ",n/a,")
    day = lambda i, text: [(i, 0, header, datetime(2026, 1, i)), (i, 1, text.format(i), datetime(2026, 1, i)), (i, 2, text.format(i), datetime(2026, 1, i))]
    files = lambda *parts: spark.createDataFrame([r for p in parts for r in p], "upload_id long, line_no int, line string, received_at timestamp")
    campuses = spark.createDataFrame([("C",)], "campus string")
    run = lambda lines: {(r.upload_id, r.check_name): r.failing_rows for r in incremental.validate_files_resumably(spark, lines, campuses, scratch, 2).collect()}
    first = run(files(day(5, row), day(6, bad), day(9, row)))
    assert {i for i, _ in first} == {5, 9} and first[5, "duplicate_record_id"] == first[5, "hours_worked_out_of_range"] == 2
    batches = len(os.listdir(os.path.join(scratch, "log")))
    assert run(files(day(5, row), day(6, bad), day(9, row))) == first
    assert len(os.listdir(os.path.join(scratch, "log"))) == batches  # the refused file is not parsed again
    later = run(files(day(5, row), day(6, bad), day(7, row), day(9, row), day(11, row)))
    assert {i for i, _ in later} == {5, 7, 9, 11} and sum(later.values()) == 4 * 4


def _landing(spark, src_table, folder, parts):
    """Write a table as several Parquet files, one per part, in arrival order."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_stage{i}"))
        produced = [f for f in os.listdir(os.path.join(folder, f"_stage{i}")) if f.endswith(".parquet")]
        shutil.copy(os.path.join(folder, f"_stage{i}", produced[0]), os.path.join(folder, f"part{i:03d}.parquet"))


def test_stream_ingest_survives_a_restart(spark, scratch):
    lines = read_table(spark, SF, "upload_lines")
    ids = sorted(r.upload_id for r in lines.select("upload_id").distinct().collect())
    half = ids[len(ids) // 2]
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    _landing(spark, lines, landing, [lines.where(F.col("upload_id") < half)])
    streaming.ingest_uploads(spark, landing, lines.schema, state, name_glob="part*.parquet")
    # A redelivery of an earlier file and the rest arrive after the restart.
    _landing(spark, lines, os.path.join(scratch, "more"), [lines.where(F.col("upload_id") == ids[0]),
                                                           lines.where(F.col("upload_id") >= half)])
    for i, f in enumerate(sorted(x for x in os.listdir(os.path.join(scratch, "more")) if x.startswith("part"))):
        shutil.copy(os.path.join(scratch, "more", f), os.path.join(landing, f"part{100 + i:03d}.parquet"))
    got = streaming.ingest_uploads(spark, landing, lines.schema, state, name_glob="part*.parquet")
    want = uploads.timesheet_upload_ingest(spark, SF).select(*streaming.INGEST_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_check_monitor_and_late_loads_match_batch(spark, scratch):
    ts = read_table(spark, SF, "timesheets")
    landing = os.path.join(scratch, "ts")
    cut = 13000
    _landing(spark, ts, landing, [ts.where(F.col("row_id") <= cut), ts.where(F.col("row_id") > cut)])
    campuses = read_table(spark, SF, "valid_campuses")
    counts = streaming.monitor_checks(spark, landing, ts.schema, campuses, os.path.join(scratch, "m"),
                                      name_glob="part*.parquet")
    pdf = ts.toPandas()
    from rowaudit.operators import summaries
    flags = summaries.with_check_failures(ts, campuses).toPandas()
    first_seen = pdf[pdf.record_id.notna()].groupby("record_id").row_id.min()
    dup_late = pdf.record_id.map(first_seen).lt(pdf.row_id).fillna(False)
    total = {r.check_name: 0 for r in counts.collect()}
    for r in counts.collect():
        total[r.check_name] += r.failing_rows
    assert total.get("duplicate_record_id", 0) == int(dup_late.sum())
    assert total.get("invalid_pay_status", 0) == int(flags["fails_invalid_pay_status"].sum())
    late = streaming.account_late_loads(spark, landing, ts.schema, os.path.join(scratch, "l"), name_glob="part*.parquet")
    late_total = late.agg(F.sum("on_time_rows"), F.sum("late_rows")).first()
    from rowaudit.functions.columns import iso_date
    valid = ts.where(iso_date("submitted_date").isNotNull()).count()
    assert late_total[0] + late_total[1] == valid
    side = [d for d in os.listdir(os.path.join(scratch, "l", "late_rows")) if d.startswith("batch=")]
    late_rows = spark.read.parquet(os.path.join(scratch, "l", "late_rows")).count()
    assert side and late_rows == late_total[1]


def test_late_loads_per_day_match_pandas(spark, scratch):
    ts = read_table(spark, ODD, "timesheets")
    landing = os.path.join(scratch, "late")
    _landing(spark, ts, landing, [ts])
    got = {r.event_day: (r.on_time_rows, r.late_rows) for r in streaming.account_late_loads(
        spark, landing, ts.schema, os.path.join(scratch, "state"), name_glob="part*.parquet").collect()}
    pdf = pd.read_parquet(f"{ODD}/timesheets.parquet")
    ok = pdf.submitted_date.fillna("").str.match(r"^\d{4}-\d{2}-\d{2}$")
    day = pd.to_datetime(pdf.submitted_date.where(ok), format="%Y-%m-%d", errors="coerce")
    pdf = pdf.assign(day=day).dropna(subset=["day"])
    start = pdf.day.dt.tz_localize("UTC") + pd.Timedelta(days=8)
    pdf = pdf.assign(late=pdf.loaded_at >= start)
    want = {d.date(): (int((~g.late).sum()), int(g.late.sum())) for d, g in pdf.groupby("day")}
    assert got == want


def test_check_monitor_per_day_matches_batch(spark, scratch):
    from rowaudit.functions.columns import utc_date
    from rowaudit.operators import summaries
    ts = read_table(spark, ODD, "timesheets")
    campuses = read_table(spark, ODD, "valid_campuses")
    cut = ts.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY row_id)")).first()[0]
    landing = os.path.join(scratch, "mon")
    _landing(spark, ts, landing, [ts.where(F.col("row_id") <= cut), ts.where(F.col("row_id") > cut)])
    got = {(r.load_day, r.check_name): r.failing_rows for r in streaming.monitor_checks(
        spark, landing, ts.schema, campuses, os.path.join(scratch, "state"), name_glob="part*.parquet").collect()}
    flags = summaries.with_check_failures(ts, campuses)
    first = ts.where(F.col("record_id").isNotNull()).groupBy("record_id").agg(F.min("row_id").alias("first"))
    flags = flags.join(first, "record_id", "left").withColumn(
        "fails_duplicate_record_id", F.coalesce(F.col("row_id") > F.col("first"), F.lit(False)))
    want = {}
    for name in preset.CHECK_NAMES:
        for r in (flags.where(F.col(summaries.fail_column(name))).groupBy(utc_date("loaded_at").alias("d"))
                  .count().collect()):
            want[(r.d, name)] = r["count"]
    assert got == want


@pytest.mark.parametrize("job", [streaming.streaming_late_loads, streaming.streaming_check_counts, streaming.streaming_upload_ingest])
def test_streams_read_tables_stored_as_folders(spark, scratch, job):
    """Uploads are split over part files: neighbouring lines go to different ones."""
    for name in ("timesheets", "upload_lines", "valid_campuses"):
        spark.read.parquet(f"{SF_SMALL}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    want = {tuple(r) for r in job(spark, SF_SMALL).collect()}
    assert want and {tuple(r) for r in job(spark, scratch).collect()} == want


def test_upsert_rerun_after_the_table_has_grown(spark, scratch):
    ts = incremental.existing_versions(read_table(spark, SF_SMALL, "timesheets"))
    none = incremental.upload_versions(uploads.loaded_rows(read_table(spark, SF_SMALL, "upload_lines").limit(0)))
    incremental.upsert(spark, f"{scratch}/a", ts.where("row_id % 2 = 0"), none)
    rerun = incremental.upsert(spark, f"{scratch}/a", ts, none)
    fresh = incremental.upsert(spark, f"{scratch}/b", ts, none)
    rows = lambda df: sorted((str(r.record_id), r.row_id) for r in df.collect())
    assert rows(rerun) == rows(fresh)


def test_small_upload_leaves_other_buckets_alone(spark, scratch):
    ts = incremental.existing_versions(read_table(spark, SF_SMALL, "timesheets"))
    store = os.path.join(scratch, "store")
    none = ts.limit(0)
    incremental.upsert(spark, store, ts, none)
    files_of = lambda: {d: sorted(os.listdir(os.path.join(store, d))) for d in os.listdir(store) if d.startswith("key_bucket=")}
    before = files_of()
    assert len(before) > 60
    incremental.upsert(spark, store, ts, none)
    assert files_of() == before  # the same versions again write nothing
    later = F.lit("2027-06-01").cast("timestamp")
    corrected = ts.where("record_id is not null").orderBy("row_id").limit(3).withColumns(
        {"source": F.lit("upload"), "line_no": F.col("row_id").cast("int"), "event_time": later, "hours_worked": F.lit(1.5)})
    table = incremental.upsert(spark, store, ts, corrected)
    changed = {d for d, names in files_of().items() if names != before.get(d)}
    assert 0 < len(changed) <= 3
    fresh = incremental.upsert(spark, os.path.join(scratch, "fresh"), ts, corrected)
    rows = lambda df: sorted(str((r.record_id, r.row_id, r.source, r.hours_worked)) for r in df.collect())
    assert rows(table) == rows(fresh) and table.where("hours_worked = 1.5 and source = 'upload'").count() == corrected.select("record_id").distinct().count()


def test_upsert_keeps_no_second_copy_of_the_table(spark, scratch):
    ts = incremental.existing_versions(read_table(spark, SF, "timesheets"))
    kept = lambda: {f for _, dirs, _ in os.walk(spark.sparkContext.getCheckpointDir().removeprefix("file:")) for f in dirs if f.startswith("rdd-")}
    before = kept()
    table = incremental.upsert(spark, f"{scratch}/store", ts, ts.limit(0))
    assert kept() == before
    assert table.where("record_id is not null").count() == ts.select("record_id").where("record_id is not null").distinct().count()
