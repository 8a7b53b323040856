"""Chains, approvals, alerts and the findings report: hot keys, reruns and reading order."""

import json
import os
import random
import re
from datetime import date

from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.operators import approvals, chains, findings, summaries
from rowaudit.plans import alerts, audit, checks, layers, payroll
from rowaudit.sources.storage import OUTPUT_DIR_CONF
from rowaudit.sources.tables import read_table

from tables_and_rows import ODD, SF_SMALL, rows_of


def test_chains_span_tasks(spark):
    pick = random.Random(5)
    rows = [(i, "hot" if pick.random() < 0.8 else f"e{pick.randrange(20)}", f"r{pick.randrange(700)}") for i in range(3000)]
    rows += [(4000, None, "r1"), (4001, "hot", None), (4002, "alone", "x"), (4003, "alone", "x")]
    df = spark.createDataFrame(rows, "row_id long, owner string, record string").repartition(5)
    first: dict = {}
    for i, owner, record in rows:
        if owner and record:
            first.setdefault(owner, {}).setdefault(record, i)
    want = set()
    for owner, own in first.items():
        ids = sorted(own, key=own.get)
        want |= {(owner, r, n + 1, ids[n - 1] if n else None, own[r]) for n, r in enumerate(ids) if len(ids) > 1}
    for span in (1, 100, 100_000):
        assert {tuple(r) for r in chains.replacement_chains(df, ["owner"], "record", "row_id", span_rows=span).collect()} == want


def test_holders_of_a_hot_id(spark):
    days = [f"2026-01-{d:02d}" for d in range(1, 32)] + ["2026-02-30", "", None, "01/05/2026"]
    rows = [(i, "S1", f"e{i % 3}", days[i % len(days)]) for i in range(400)] + [(900, None, "e1", days[4]), (901, "S1", None, days[4]), (902, "s1", "e1", days[4])]
    held = [("S1", "e1", date(2026, 1, 5), date(2026, 1, 9)), ("S1", "e1", date(2026, 1, 8), date(2026, 1, 12)), ("S1", "e2", date(2026, 1, 30), None), ("S1", None, date(2026, 1, 1), None)]
    df = spark.createDataFrame(rows, "row_id long, supervisor_id string, employee_id string, day string")
    holders = spark.createDataFrame(held, "supervisor_id string, employee_id string, valid_from date, valid_to date")
    want = {i for i, s, e, d in rows if s == "S1" and re.fullmatch(r"2026-01-\d\d", d or "")
            and (e == "e1" and 5 <= int(d[-2:]) <= 12 or e == "e2" and int(d[-2:]) >= 30)}
    for hot in (20, 10 ** 6):
        got = approvals.held_on_day(df, holders, ["supervisor_id", "employee_id"], "day", hot_rows=hot)
        assert got.columns == df.columns and sorted(r.row_id for r in got.collect()) == sorted(want)


def test_alerts_are_logged_once(spark, scratch):
    days = lambda *marks: spark.createDataFrame([("s", p, d, ok) for d, p, ok in marks], "suite_name string, position int, day int, success boolean")
    seen = [(1, 1, True), (1, 2, False), (2, 1, False), (2, 2, False), (4, 1, True), (4, 2, True)]
    changes = lambda *marks: alerts.verdict_changes(days(*marks), "day").select("day", "position", "alert")
    want = {(1, 2, "failed"), (2, 1, "failed"), (4, 1, "recovered"), (4, 2, "recovered")}
    log = os.path.join(scratch, "log")
    for _ in range(2):
        assert {tuple(r) for r in alerts.append_once(changes(*seen), log, ["day", "position"]).collect()} == want
    assert len([d for d in os.listdir(log) if d.startswith("batch=")]) == 1
    os.remove(os.path.join(log, "batch=000000", "_SUCCESS"))  # as if the run had stopped while writing
    later = alerts.append_once(changes(*seen, (5, 2, False)), log, ["day", "position"])
    assert sorted(tuple(r) for r in later.collect()) == sorted(want | {(5, 2, "failed")})


def test_findings_hold_each_checks_rows(spark):
    ts, campuses = read_table(spark, ODD, "timesheets"), read_table(spark, ODD, "valid_campuses")
    found = findings.all_findings(ts, campuses)
    for c in preset.CHECKS:
        rows = c.rows(ts, campuses)
        want = rows.select(F.to_json(F.struct(*rows.columns)))
        assert rows_of(found.where(F.col("check_no") == c.no).select("row_json")) == rows_of(want)


def test_report_files_read_in_order(spark, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    report = audit.full_findings_report(spark, SF_SMALL)
    totals = {r.check_no: r.failing_rows for r in summaries.defect_rollup(read_table(spark, SF_SMALL, "timesheets"), read_table(spark, SF_SMALL, "valid_campuses")).collect()}
    spark.conf.unset(OUTPUT_DIR_CONF)
    folder = os.path.join(scratch, "findings_report", "findings")
    for no, total in totals.items():
        own = os.path.join(folder, f"check_no={no}")
        files = sorted(f for f in os.listdir(own) if f.startswith("part-")) if total else []
        read = [r for f in files for r in spark.read.parquet(os.path.join(own, f)).collect()]
        assert [r.position for r in read] == list(range(1, total + 1))
        assert all(json.loads(r.row_json).get("record_id") == r.record_id for r in read)
    digest = checks.findings_digest(spark, SF_SMALL).where("position is not null").select("check_no", "position", "row_id", "record_id")
    assert rows_of(digest) == rows_of(report.where("position <= 5"))


def test_digest_reads_the_table_for_rows_totals_and_keys(spark):
    digest = checks.findings_digest(spark, SF_SMALL)
    digest.collect()
    plan = digest._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("timesheets.parquet") == 3


def test_reports_on_tables_without_findings(spark, scratch):
    for name in ("timesheets", "valid_campuses", "expectation_suite"):
        df = read_table(spark, SF_SMALL, name)
        (df.limit(0) if name == "timesheets" else df).write.parquet(f"{scratch}/{name}.parquet")
    assert audit.full_findings_report(spark, scratch).count() == payroll.payroll_register_run(spark, scratch).count() == 0
    assert alerts.suite_failure_alerts(spark, scratch).count() == alerts.suite_history_run(spark, scratch).count() == 0
    assert {tuple(r)[1:] for r in layers.check_layer_differences(spark, scratch).collect()} == {(0, 0, 0)}
