"""Random small tables with odd values: every check agrees with a plain Python statement of it."""

import datetime
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowaudit import preset

SCHEMA = ("row_id long, record_id string, employee_id string, campus string, hours_worked double, "
          "hourly_rate double, calculated_pay double, pay_status string, submitted_date string, approved_date string")
CAMPUSES = ["Campus A", "Campus B"]

text = st.sampled_from([None, "", " ", "  ", "Campus A", "campus a", "Campus A ", "Campus B", "\t"])
status = st.sampled_from([None, "", "Approved", "approved", " Pending", "Pending", "Rejected", "Processing", "Unknown"])
number = st.sampled_from([None, float("nan"), -1.0, 0.0, 0.1, 1.0, 7.24, 7.25, 10.0, 40.0, 40.01, 100.0, 1.02, 10.02])
date = st.sampled_from([None, "", "2026-01-01", "2026-01-02", "2026-02-30", "01/02/2026", "2026-01-10"])
key = st.sampled_from([None, "TS-1", "TS-2", "TS-3", "TS-1 ", "ts-1"])
row = st.tuples(key, text, number, number, number, status, date, date)


def present(v):
    return v is not None and not math.isnan(v)


def iso(v):
    if v is None or len(v) != 10 or v[4] != "-" or v[7] != "-":
        return None
    try:
        return datetime.date(int(v[:4]), int(v[5:7]), int(v[8:]))
    except ValueError:
        return None


def expected(rows):
    """Rows are (row_id, record_id, employee_id, campus, hours, rate, pay, status, submitted, approved)."""
    keys = {}
    for r in rows:
        keys[r[1]] = keys.get(r[1], 0) + 1
    out = {"duplicate_record_id": sum(1 for n in keys.values() if n > 1)}
    out["missing_required_field"] = sum(1 for r in rows if not present(r[5]) or r[3] is None or r[3].strip(" ") == "")
    out["hours_worked_out_of_range"] = sum(1 for r in rows if present(r[4]) and (r[4] <= 0 or r[4] > 40))
    out["hourly_rate_below_minimum_wage"] = sum(1 for r in rows if present(r[5]) and r[5] < 7.25)
    out["pay_reconciliation_mismatch"] = sum(
        1 for r in rows if present(r[4]) and present(r[5]) and present(r[6]) and abs(r[6] - r[4] * r[5]) > 0.02)
    out["approved_before_submitted"] = sum(1 for r in rows if r[8] is not None and r[9] is not None and r[9] < r[8])
    out["invalid_campus_code"] = sum(1 for r in rows if r[3] is not None and r[3] not in CAMPUSES)
    out["invalid_pay_status"] = sum(1 for r in rows if r[7] is not None and r[7] not in preset.PAY_STATUSES)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25))
def test_rollup_matches_plain_python(spark, raw):
    from rowaudit.operators import summaries
    rows = [(i, k, "EMP-1", c, h, r, p, s, sub, app) for i, (k, c, h, r, p, s, sub, app) in enumerate(raw)]
    ts = spark.createDataFrame(rows, SCHEMA)
    campuses = spark.createDataFrame([(c,) for c in CAMPUSES], "campus string")
    got = {r.check_name: r.failing_rows for r in summaries.defect_rollup(ts, campuses).collect()}
    assert got == expected(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(date, date), min_size=1, max_size=20))
def test_sequence_flag_matches_plain_python(spark, pairs):
    df = spark.createDataFrame(pairs, "submitted_date string, approved_date string")
    got = [r[0] for r in df.select(preset.rules.sequence_flag("submitted_date", "approved_date")).collect()]
    want = [iso(a) is not None and iso(s) is not None and iso(a) >= iso(s) for s, a in pairs]
    assert got == want


bounds = st.sampled_from([(None, None), (0.0, None), (None, 40.0), (0.0, 40.0), (7.25, 30.0)])
strict = st.sampled_from([None, True, False])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(number, key), min_size=0, max_size=25), bounds, strict, strict)
def test_expectation_counts_match_plain_python(spark, raw, bound, smin, smax):
    from rowaudit.operators import expectations as ex
    df = spark.createDataFrame([(i, x, k) for i, (x, k) in enumerate(raw)], "row_id long, x double, k string")
    rules = [ex.Expectation("s", "t", 1, "not_null", "x"),
             ex.Expectation("s", "t", 2, "unique", "k"),
             ex.Expectation("s", "t", 3, "between", "x", bound[0], bound[1], bool(smin), bool(smax)),
             ex.Expectation("s", "t", 4, "in_set", "k", value_set=("TS-1", "TS-2"))]
    got = {r.position: r for r in ex.metrics(ex.raw_counts(rules, {"t": df})).collect()}
    xs = [x for x, _ in raw]
    ks = [k for _, k in raw]
    assert got[1].unexpected_count == sum(1 for x in xs if not present(x))
    counts = {}
    for k in ks:
        if k is not None:
            counts[k] = counts.get(k, 0) + 1
    assert got[2].unexpected_count == sum(n for n in counts.values() if n > 1)
    assert got[2].missing_count == sum(1 for k in ks if k is None)
    lo, hi = bound

    def outside(x):
        return ((lo is not None and (x <= lo if smin else x < lo))
                or (hi is not None and (x >= hi if smax else x > hi)))
    assert got[3].missing_count == sum(1 for x in xs if not present(x))
    assert got[3].unexpected_count == sum(1 for x in xs if present(x) and outside(x))
    assert got[4].unexpected_count == sum(1 for k in ks if k is not None and k not in ("TS-1", "TS-2"))
    n = len(raw)
    evaluated = n - got[3].missing_count
    want_pct = None if evaluated == 0 else got[3].unexpected_count / evaluated * 100
    assert got[3].unexpected_percent == want_pct


field = st.text(alphabet=st.sampled_from(list('ab ,"x\t') + ["é"]), max_size=6)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(field, min_size=1, max_size=6), min_size=1, max_size=15))
def test_csv_split_matches_python_csv(spark, rows):
    import csv
    import io
    from rowaudit.sources import upload_csv
    lines = []
    for r in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(r)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = [r[0] for r in df.orderBy("i").select(upload_csv.split_fields(df.line)).collect()]
    assert got == [next(csv.reader([line])) for line in lines]
