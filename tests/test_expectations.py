"""Expectation metrics, verdicts, samples and documents against a plain pandas recomputation."""

import json
import time
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.operators import expectations as ex
from rowaudit.plans import expectations as q
from rowaudit.sources.tables import read_table

from tables_and_rows import ODD, SF, rows_of

TABLES = [SF, ODD]


def _load(tables_dir):
    ts = pd.read_parquet(f"{tables_dir}/timesheets.parquet")
    emp = pd.read_parquet(f"{tables_dir}/employees.parquet")
    suite = pd.read_parquet(f"{tables_dir}/expectation_suite.parquet").drop_duplicates(["suite_name", "position"])
    d = ts["calculated_pay"] - ts["hours_worked"] * ts["hourly_rate"]
    ts["pay_reconciles"] = (d.abs() <= 0.02).fillna(False) & ts[["hours_worked", "hourly_rate", "calculated_pay"]].notna().all(axis=1)
    iso = r"^\d{4}-\d{2}-\d{2}$"

    def parse(s):
        ok = s.fillna("").str.match(iso)
        return pd.to_datetime(s.where(ok), format="%Y-%m-%d", errors="coerce")

    ts["approval_sequence_valid"] = (parse(ts["approved_date"]) >= parse(ts["submitted_date"])).fillna(False)
    return {"timesheets": ts, "employees": emp}, suite


def _text(v):
    if isinstance(v, (bool, np.bool_)):
        return "true" if v else "false"
    return v


def brute_metrics(tables_dir):
    tables, suite = _load(tables_dir)
    out = {}
    for _, e in suite.iterrows():
        df = tables[e.table_name]
        col = df[e.column_name]
        n = len(df)
        is_float = col.dtype.kind == "f"
        if e.kind == "not_null":
            m, u = None, int(col.isna().sum())
        elif e.kind == "unique":
            present = col[col.notna()]
            counts = present.value_counts()
            m, u = int(col.isna().sum()), int(counts[counts > 1].sum())
        elif e.kind == "between":
            v = col.astype(float)
            present = v[v.notna()]
            bad = pd.Series(False, index=present.index)
            if not pd.isna(e.min_value):
                bad |= (present <= e.min_value) if e.strict_min is True else (present < e.min_value)
            if not pd.isna(e.max_value):
                bad |= (present >= e.max_value) if e.strict_max is True else (present > e.max_value)
            m, u = int(v.isna().sum()), int(bad.sum())
        else:
            present = col[col.notna()].map(_text)
            allowed = set(e.value_set) if e.value_set is not None else set()
            m, u = int(col.isna().sum()), int((~present.isin(allowed)).sum())
        evaluated = n if e.kind == "not_null" else n - m
        share = (evaluated - u) / evaluated if evaluated else None
        success = evaluated == 0 or share >= e.mostly
        out[(e.suite_name, int(e.position))] = dict(n=n, m=m, u=u, evaluated=evaluated, success=bool(success))
    return out


@pytest.mark.parametrize("tables_dir", TABLES, ids=["sf0.01", "odd"])
def test_metrics_and_verdicts(spark, tables_dir):
    want = brute_metrics(tables_dir)
    got = {(r.suite_name, r.position): r for r in q.expectation_metrics(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g.element_count == w["n"], k
        assert g.unexpected_count == w["u"], k
        assert g.missing_count == w["m"], k
        denom = w["n"] if g.kind == "not_null" else w["n"] - (w["m"] or 0)
        expect_pct = None if denom == 0 else w["u"] / denom * 100
        assert (g.unexpected_percent is None) == (expect_pct is None)
        if expect_pct is not None:
            assert g.unexpected_percent == expect_pct
    verdicts = {(r.suite_name, r.position): r for r in q.mostly_verdicts(spark, tables_dir).collect()}
    for k, w in want.items():
        assert verdicts[k].success == w["success"], k
        assert verdicts[k].evaluated_count == w["evaluated"], k


@pytest.mark.parametrize("tables_dir", TABLES, ids=["sf0.01", "odd"])
def test_suite_verdicts_and_failure_rows(spark, tables_dir):
    want = brute_metrics(tables_dir)
    suites = {r.suite_name: r for r in q.validate_suite(spark, tables_dir).collect()}
    for name, s in suites.items():
        mine = {k: v for k, v in want.items() if k[0] == name}
        assert s.expectations == len(mine)
        assert s.failed == sum(not v["success"] for v in mine.values())
        assert s.passed + s.failed == s.expectations
        assert s.success == (s.failed == 0)
    failures = q.expectation_failure_rows(spark, tables_dir)
    per_rule = {(r.suite_name, r.position): r["count"] for r in failures.groupBy("suite_name", "position").count().collect()}
    for k, w in want.items():
        tables, _ = _load(tables_dir)
        if k[0] in suites and suites[k[0]].table_name == "timesheets":
            assert per_rule.get(k, 0) == w["u"], k


def test_samples_are_first_twenty_in_load_order(spark):
    failures = q.expectation_failure_rows(spark, SF).toPandas()
    samples = q.unexpected_samples(spark, SF).toPandas()
    for (suite, pos), grp in failures.groupby(["suite_name", "position"]):
        want = sorted(grp.row_id)[:20]
        got = samples[(samples.suite_name == suite) & (samples.position == pos)].sort_values("sample_rank")
        assert list(got.row_id) == want
        assert list(got.sample_rank) == list(range(1, len(want) + 1))


def test_value_counts_cover_the_sample_only(spark):
    samples = q.unexpected_samples(spark, SF).toPandas()
    counts = q.unexpected_value_counts(spark, SF).toPandas()
    for (suite, pos), grp in counts.groupby(["suite_name", "position"]):
        size = len(samples[(samples.suite_name == suite) & (samples.position == pos)])
        assert grp.sample_count.sum() == size <= 20
        ordered = grp.sort_values("value_rank")
        assert list(ordered.value_rank) == list(range(1, len(grp) + 1))
        assert list(ordered.sample_count) == sorted(ordered.sample_count, reverse=True)


def test_summary_rounds_and_zero_fills(spark):
    got = {(r.suite_name, r.position): r for r in q.expectation_summary(spark, SF).collect()}
    metrics = {(r.suite_name, r.position): r for r in q.expectation_metrics(spark, SF).collect()}
    for k, r in got.items():
        pct = metrics[k].unexpected_percent
        want = 0.0 if pct is None else float(Decimal(repr(pct)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert r.unexpected_percent == want


def test_result_documents_parse_and_agree(spark):
    docs = {r.suite_name: json.loads(r.document) for r in q.write_suite_results_json(spark, SF).collect()}
    suites = {r.suite_name: r for r in q.validate_suite(spark, SF).collect()}
    for name, doc in docs.items():
        assert doc["success"] == suites[name].success
        assert doc["row_count"] == suites[name].row_count
        positions = [r["position"] for r in doc["results"]]
        assert positions == sorted(positions)
        for r in doc["results"]:
            assert "missing_percent" in r["metrics"]
            if suites[name].table_name == "timesheets":
                assert len(r["samples"]) <= 20


def test_unknown_column_is_rejected_before_any_job(spark):
    from rowaudit.operators import expectations as ex
    bad = ex.Expectation("s", "timesheets", 1, "not_null", "no_such_column")
    ts = spark.read.parquet(f"{SF}/timesheets.parquet")
    with pytest.raises(ValueError, match="unknown column"):
        ex.raw_counts([bad], {"timesheets": ts})


def test_per_upload_validation_matches_whole_batches(spark):
    got = q.validate_by_upload(spark, SF).where("upload_id = 3").collect()
    ts = pd.read_parquet(f"{SF}/timesheets.parquet")
    batch = ts[ts.upload_id == 3]
    by_pos = {r.position: r for r in got}
    assert by_pos[1].unexpected_count == int(batch.record_id.isna().sum())
    vc = batch.record_id.dropna().value_counts()
    assert by_pos[2].unexpected_count == int(vc[vc > 1].sum())
    assert by_pos[3].unexpected_count == int(batch.hourly_rate.isna().sum())


def test_validate_suite_rejects_unknown_column_end_to_end(spark, scratch):
    from tables_and_rows import SF_SMALL
    for t in ("timesheets", "employees"):
        spark.read.parquet(f"{SF_SMALL}/{t}.parquet").write.parquet(f"{scratch}/{t}.parquet")
    suite = spark.read.parquet(f"{SF_SMALL}/expectation_suite.parquet")
    # Made up for the test: one extra rule naming a column that no table has.
    bad = suite.limit(1).selectExpr("suite_name", "table_name", "99 AS position", "kind",
                                    "'no_such_column' AS column_name", "min_value", "max_value",
                                    "strict_min", "strict_max", "value_set", "mostly")
    suite.unionByName(bad).write.parquet(f"{scratch}/expectation_suite.parquet")
    with pytest.raises(ValueError, match="unknown column"):
        q.validate_suite(spark, scratch)


def test_a_thousand_rules_plan_quickly_and_count_the_same(spark, monkeypatch):
    ts = preset.with_rule_flags(read_table(spark, ODD, "timesheets")).withColumn("half", F.when(F.col("row_id") % 3 > 0, F.col("row_id") % 3))
    few = [ex.Expectation("s", "timesheets", i, kind, column, low, high, strict, not strict, values)
           for i, (kind, column, low, high, strict, values) in enumerate([
               ("not_null", "hourly_rate", None, None, False, None), ("not_null", "campus", None, None, False, None),
               ("between", "hours_worked", 0.0, 40.0, True, None), ("between", "hours_worked", None, 7.25, True, None),
               ("between", "calculated_pay", 100.0, None, False, None), ("between", "row_id", 10.0, float("inf"), True, None),
               ("in_set", "campus", None, None, False, ("Northgate Campus", "it's \"quoted\"")), ("in_set", "pay_status", None, None, False, ()),
               ("in_set", "pay_reconciles", None, None, False, ("true",)), ("in_set", "pay_status", None, None, False, None)])]
    for by in ([], ["half"]):  # a group column with NULLs
        compiled = rows_of(ex.raw_counts(few, {"timesheets": ts}, by))
        with monkeypatch.context() as patch:
            patch.setattr(ex, "COMPILED_RULES", 0)
            assert rows_of(ex.raw_counts(few, {"timesheets": ts}, by)) == compiled
    many = [replace(few[i % len(few)], position=i) for i in range(1000)]
    began = time.monotonic()
    verdicts = ex.verdicts(ex.metrics(ex.raw_counts(many, {"timesheets": ts})), many)
    verdicts._jdf.queryExecution().executedPlan()
    assert time.monotonic() - began < 10
    counts = {r.position: r.unexpected_count for r in verdicts.collect()}
    assert len(counts) == 1000 and all(counts[i] == counts[i % len(few)] for i in counts)
