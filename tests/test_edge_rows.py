"""One clean row changed one way at a time: which checks and expectations catch it."""

import pytest

from rowaudit import preset
from rowaudit.operators import expectations as ex
from rowaudit.operators import summaries

CAMPUSES = ["Campus A", "Campus B"]
BASE = dict(row_id=1, record_id="TS-1", employee_id="EMP-1", employee_name="Employee 1", campus="Campus A",
            department="Library", pay_period_end="2026-01-01", hours_worked=10.0, hourly_rate=10.0,
            calculated_pay=100.0, pay_status="Approved", submitted_date="2026-01-02", approved_date="2026-01-03",
            supervisor_id="SUP-001")
SCHEMA = ("row_id long, record_id string, employee_id string, employee_name string, campus string, department string, "
          "pay_period_end string, hours_worked double, hourly_rate double, calculated_pay double, pay_status string, "
          "submitted_date string, approved_date string, supervisor_id string")
NAN = float("nan")

# Each case: changes to the clean row, and the checks expected to flag it.
CASES = [
    ({"hours_worked": 0.0, "calculated_pay": 0.0}, {"hours_worked_out_of_range"}),
    ({"hours_worked": 40.0, "calculated_pay": 400.0}, set()),
    ({"hours_worked": 40.01, "calculated_pay": 400.1}, {"hours_worked_out_of_range"}),
    ({"hours_worked": None}, set()),
    ({"hourly_rate": 7.25, "calculated_pay": 72.5}, set()),
    ({"hourly_rate": 7.24, "calculated_pay": 72.4}, {"hourly_rate_below_minimum_wage"}),
    ({"hourly_rate": None}, {"missing_required_field"}),
    ({"hourly_rate": NAN}, {"missing_required_field"}),
    ({"calculated_pay": None}, set()),
    ({"hours_worked": 1.0, "hourly_rate": 10.0, "calculated_pay": 10.02}, set()),
    ({"hours_worked": 0.1, "hourly_rate": 10.0, "calculated_pay": 1.02}, {"pay_reconciliation_mismatch"}),
    ({"campus": None}, {"missing_required_field"}),
    ({"campus": "   "}, {"missing_required_field", "invalid_campus_code"}),
    ({"campus": "\t"}, {"invalid_campus_code"}),
    ({"campus": "campus a"}, {"invalid_campus_code"}),
    ({"hourly_rate": None, "campus": None}, {"missing_required_field"}),
    ({"pay_status": ""}, {"invalid_pay_status"}),
    ({"pay_status": "approved"}, {"invalid_pay_status"}),
    ({"pay_status": None}, set()),
    ({"approved_date": "2026-01-02"}, set()),
    ({"approved_date": ""}, {"approved_before_submitted"}),
    ({"submitted_date": ""}, set()),
    ({"approved_date": None}, set()),
]


def _table(spark, changes):
    row = dict(BASE)
    row.update(changes)
    return spark.createDataFrame([tuple(row[k] for k in BASE)], SCHEMA)


@pytest.mark.parametrize("changes,flagged", CASES, ids=[str(c[0]) for c in CASES])
def test_checks_flag_exactly(spark, changes, flagged):
    ts = _table(spark, changes)
    campuses = spark.createDataFrame([(c,) for c in CAMPUSES], "campus string")
    got = {r.check_name for r in summaries.defect_rollup(ts, campuses).collect() if r.failing_rows}
    assert got == flagged
    rows = {c.name: c.rows(ts, campuses).count() for c in preset.CHECKS}
    assert {k for k, v in rows.items() if v} == flagged


def test_empty_table_gives_eight_zeros(spark):
    ts = _table(spark, {}).limit(0)
    campuses = spark.createDataFrame([(c,) for c in CAMPUSES], "campus string")
    got = summaries.defect_rollup(ts, campuses).collect()
    assert len(got) == 8 and all(r.failing_rows == 0 for r in got)
    rules = [ex.Expectation("s", "timesheets", 1, "not_null", "record_id"),
             ex.Expectation("s", "timesheets", 2, "unique", "record_id"),
             ex.Expectation("s", "timesheets", 3, "between", "hours_worked", 0.0, 40.0, True, False)]
    v = ex.verdicts(ex.metrics(ex.raw_counts(rules, {"timesheets": ts})), rules).collect()
    assert all(r.success for r in v)
    assert all(r.unexpected_percent is None for r in v)


def test_repeated_and_null_keys(spark):
    rows = [dict(BASE, row_id=i, record_id=k) for i, k in enumerate(["A", "A", "A", None, None, "B"])]
    ts = spark.createDataFrame([tuple(r[k] for k in BASE) for r in rows], SCHEMA)
    dups = {r.record_id: r.occurrence_count for r in preset.CHECKS[0].rows(ts, None).collect()}
    assert dups == {"A": 3, None: 2}
    rule = ex.Expectation("s", "timesheets", 1, "unique", "record_id")
    m = ex.metrics(ex.raw_counts([rule], {"timesheets": ts})).first()
    assert (m.unexpected_count, m.missing_count) == (3, 2)


def test_sequence_flag_needs_real_iso_days(spark):
    cases = [("2026-01-02", "2026-01-02", True), ("2026-01-02", "2026-01-01", False),
             ("2026-02-27", "2026-02-30", False), ("01/02/2026", "2026-01-03", False), (None, "2026-01-03", False)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "submitted_date string, approved_date string")
    got = [r[0] for r in df.select(preset.rules.sequence_flag("submitted_date", "approved_date")).collect()]
    assert got == [c[2] for c in cases]
