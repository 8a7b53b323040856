"""Reports on corrected and uploaded rows, and exact totals, against plain Python."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.functions.columns import exact_total
from rowaudit.operators import summaries
from rowaudit.plans import corrections, uploads
from rowaudit.plans.uploads import loaded_rows
from rowaudit.sources.storage import OUTPUT_DIR_CONF
from rowaudit.sources.tables import read_table

from tables_and_rows import ODD, SF_SMALL


@pytest.mark.parametrize("tables_dir", [SF_SMALL, ODD], ids=["sf0.001", "odd"])
def test_correction_effects(spark, scratch, tables_dir):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    got = Counter(tuple(r) for r in corrections.correction_effects_run(spark, tables_dir).collect())
    spark.conf.unset(OUTPUT_DIR_CONF)
    campuses = read_table(spark, tables_dir, "valid_campuses")
    allowed = {r.campus for r in campuses.collect()}
    stored = read_table(spark, tables_dir, "timesheets").collect()
    new = loaded_rows(read_table(spark, tables_dir, "upload_lines")).collect()

    def fails(r):
        number = lambda x: x is not None and x == x
        whole = number(r.hours_worked) and number(r.hourly_rate) and number(r.calculated_pay)
        tests = [not number(r.hourly_rate) or r.campus is None or not r.campus.strip(" "), number(r.hours_worked) and not 0 < r.hours_worked <= 40,
                 number(r.hourly_rate) and r.hourly_rate < 7.25, whole and abs(r.calculated_pay - r.hours_worked * r.hourly_rate) > 0.02,
                 None not in (r.approved_date, r.submitted_date) and r.approved_date < r.submitted_date,
                 r.campus is not None and r.campus not in allowed, r.pay_status is not None and r.pay_status not in preset.PAY_STATUSES]
        return {n for n, t in zip(preset.CHECK_NAMES[1:], tests, strict=True) if t}

    versions = defaultdict(list)
    for r in stored:
        versions[r.record_id].append(((r.loaded_at, 0, r.upload_id if r.upload_id is not None else -1, r.row_id), (r.loaded_at, r.row_id), r))
    for r in new:
        versions[r.record_id].append(((r.received_at, 1, r.upload_id, r.line_no), None, r))
    want = Counter()
    for record, own in versions.items():
        old, newest = [v for v in own if v[1]], max(own, key=lambda v: v[0])
        if record is None or not old or newest[1]:
            continue
        a, b = fails(max(old, key=lambda v: v[1])[2]), fails(newest[2])
        for n in a | b:
            want[record, n, "resolved" if n not in b else "remaining" if n in a else "introduced", newest[2].upload_id, newest[2].line_no] += 1
    assert got == want and sum(want.values()) > 0
    folder = os.path.join(scratch, "correction_effects")
    back = spark.read.parquet(os.path.join(folder, "to_send_back"))
    assert back.count() == sum(n for k, n in want.items() if k[2] != "resolved") and "file_name" in back.columns
    totals = {(r.check_name, r.outcome): r.records for r in spark.read.parquet(os.path.join(folder, "totals")).collect()}
    assert totals == Counter(k[1:3] for k in want.elements())


def test_rates_by_sending_site(spark):
    campuses = read_table(spark, ODD, "valid_campuses")
    rows = loaded_rows(read_table(spark, ODD, "upload_lines"))
    sites = {r.upload_id: r.campus for r in read_table(spark, ODD, "uploads").collect()}
    labels = summaries.with_check_failures(rows, campuses).select("upload_id", summaries.failed_checks().alias("failed")).collect()
    size, bad = Counter(sites.get(r.upload_id) for r in labels), Counter((sites.get(r.upload_id), n) for r in labels for n in r.failed)
    got = {(r.sending_site, r.check_name): (r["rows"], r.failing_rows) for r in uploads.defect_rates_by_sending_site(spark, ODD).collect()}
    assert got == {(s, n): (size[s], bad[s, n]) for s in size for n in preset.CHECK_NAMES}


def test_totals_do_not_depend_on_order(spark):
    pick = random.Random(1)
    values = [round(pick.uniform(0, 3000), 2) for _ in range(4000)] + [0.1] * 99 + [None, float("nan")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v double")
    cents = sum(round(v * 100) for v in values if v is not None and v == v)
    got = {df.orderBy(F.xxhash64("i", F.lit(seed))).repartition(seed + 1).agg(exact_total("v")).first()[0] for seed in range(4)}
    assert got == {cents / 100}
    assert spark.createDataFrame([(1e30,), (1.0,)], "v double").agg(exact_total("v")).first()[0] == 1e30
    assert spark.createDataFrame([(0.0000005,), (0.0,)], "v double").agg(exact_total("v")).first()[0] == 0.000001
