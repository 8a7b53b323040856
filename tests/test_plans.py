"""Plan shape and laws: no Python in the hot path, one scan for many rules, stable results."""

import pytest
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.operators import summaries
from rowaudit.plans import checks, expectations, records
from rowaudit.sources.tables import read_table

from tables_and_rows import ODD, SF


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [checks.defect_rollup, checks.row_defect_labels, checks.pay_reconciliation_mismatch,
                                expectations.expectation_metrics, expectations.unexpected_samples,
                                records.dedup_timesheets, records.hours_outliers_per_employee])
def test_no_python_udfs(spark, fn):
    plan = _plan(fn(spark, SF))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _scans(plan: str, table: str) -> int:
    return plan.count(f"{table}.parquet")


def test_rollup_reads_the_table_twice_for_eight_checks(spark):
    plan = _plan(checks.defect_rollup(spark, SF))
    assert _scans(plan, "timesheets") == 2


def test_suite_scans_do_not_grow_with_rules(spark):
    plan = _plan(expectations.expectation_metrics(spark, SF))
    rules = expectations.load_rules(spark, SF)
    unique_on_ts = sum(1 for e in rules if e.table_name == "timesheets" and e.kind == "unique")
    row_level_ts = sum(1 for e in rules if e.table_name == "timesheets" and e.kind != "unique")
    assert row_level_ts >= 9
    assert _scans(plan, "timesheets") == 1 + unique_on_ts


def test_filters_reach_the_scan(spark):
    plan = checks.rate_below_minimum(spark, SF)._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(hourly_rate,7.25)" in plan


def test_uniqueness_equals_duplicate_counts(spark):
    dups = checks.duplicate_record_ids(spark, SF).where(F.col("record_id").isNotNull())
    total = dups.agg(F.sum("occurrence_count")).first()[0]
    m = expectations.unique_expectation_counts(spark, SF).where(
        (F.col("suite_name") == "timesheet_core") & (F.col("column_name") == "record_id")).first()
    assert m.unexpected_count == total


@pytest.mark.parametrize("tables_dir", [SF, ODD], ids=["sf0.01", "odd"])
def test_repartitioning_changes_nothing(spark, tables_dir):
    ts = read_table(spark, tables_dir, "timesheets")
    campuses = read_table(spark, tables_dir, "valid_campuses")
    a = summaries.row_defect_labels(summaries.with_check_failures(ts, campuses))
    b = summaries.row_defect_labels(summaries.with_check_failures(ts.repartition(13, "campus"), campuses))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ra = sorted(tuple(r) for r in summaries.defect_rollup(ts, campuses).collect())
    rb = sorted(tuple(r) for r in summaries.defect_rollup(ts.repartition(7), campuses).collect())
    assert ra == rb


def test_labels_agree_with_check_outputs(spark):
    labels = checks.row_defect_labels(spark, SF)
    for name, fn in [("missing_required_field", checks.missing_required_fields),
                     ("invalid_pay_status", checks.invalid_pay_status),
                     ("pay_reconciliation_mismatch", checks.pay_reconciliation_mismatch)]:
        flagged = labels.where(F.array_contains("failed_checks", name)).count()
        assert flagged == fn(spark, SF).count()


def test_findings_digest_lists_first_rows(spark):
    digest = checks.findings_digest(spark, SF).collect()
    rollup = {r.check_name: r.failing_rows for r in checks.defect_rollup(spark, SF).collect()}
    from rowaudit import preset
    by_check = {}
    for r in digest:
        by_check.setdefault(r.check_no, []).append(r)
    assert sorted(by_check) == list(range(1, 9))
    for c in preset.CHECKS:
        rows = sorted(by_check[c.no], key=lambda r: r.position or 0)
        total = rollup[c.name]
        assert all(r.rows_returned == total and r.truncated == (total > 5) for r in rows)
        if total == 0:
            assert len(rows) == 1 and rows[0].position is None and rows[0].row_json is None
        else:
            assert [r.position for r in rows] == list(range(1, min(5, total) + 1))
    pay = sorted(by_check[5], key=lambda r: r.position)
    import json
    diffs = [abs(json.loads(r.row_json)["calculated_pay"] - json.loads(r.row_json)["hours_worked"]
                 * json.loads(r.row_json)["hourly_rate"]) for r in pay]
    assert diffs == sorted(diffs, reverse=True)
    mism = checks.pay_reconciliation_mismatch(spark, SF).toPandas()
    biggest = (mism.calculated_pay - mism.hours_worked * mism.hourly_rate).abs().max()
    assert abs(diffs[0] - biggest) < 1e-9
    later = sorted(by_check[2], key=lambda r: r.position)
    assert [r.row_id for r in later] == sorted(
        checks.missing_required_fields(spark, SF).toPandas().row_id)[:5]


def test_check_failures_compare_only_rows_that_may_be_repeated(spark):
    failures = summaries.with_check_failures(read_table(spark, SF, "timesheets"), read_table(spark, SF, "valid_campuses"))
    assert "getbit" in _plan(failures)


def test_risk_features_join_only_rows_that_may_be_off_the_roster(spark):
    from rowaudit.operators import risk
    ts = read_table(spark, SF, "timesheets").withColumns({f"fails_{n}": F.lit(False) for n in preset.CHECK_NAMES})
    assert "getbit" in _plan(risk.risk_features(ts, read_table(spark, SF, "employees")))


def test_conflicts_shuffle_only_content_that_may_be_repeated(spark):
    assert "getbit" in _plan(records.conflicting_duplicates(spark, SF))
