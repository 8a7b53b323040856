"""Salted joins give the same rows as plain joins, with hot and NULL keys spread out."""

from pyspark.sql import functions as F

from rowaudit.operators import roster
from rowaudit.operators.expectations import flag_repeated
from rowaudit.operators.joins import flag_held, hot_keys, salted_join, split_repeats
from rowaudit.sources.tables import read_table

from tables_and_rows import ODD, SF


def test_salting_changes_nothing_but_placement(spark):
    ts = read_table(spark, SF, "timesheets")
    current = roster.current_versions(read_table(spark, SF, "employees"))
    plain = roster.after_end_date(ts, current, hot_rows=10**12)
    salted = roster.after_end_date(ts, current, hot_rows=50)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    a = roster.name_mismatches(ts, current, hot_rows=10**12)
    b = roster.name_mismatches(ts, current, hot_rows=50)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_flag_with_every_key_hot(spark):
    ts = read_table(spark, ODD, "timesheets")
    cold = flag_repeated(ts, "record_id", "rep").select("row_id", "rep")
    hot = flag_repeated(ts, "record_id", "rep", hot_rows=2).select("row_id", "rep")
    assert cold.exceptAll(hot).count() == 0 and hot.exceptAll(cold).count() == 0


def test_rows_with_unique_values_need_no_comparison(spark):
    # Made-up rows: 5,000 values of their own, one value 40 times, two values twice, three NULLs.
    keys = [f"k{i}" for i in range(5000)] + ["many"] * 40 + ["a", "a", "b", "b"] + [None] * 3
    df = spark.createDataFrame(list(enumerate(keys)), "row_id long, k string")
    again, once = split_repeats(df, "k")
    compared = [r.k for r in again.collect()]
    assert {k: compared.count(k) for k in ("many", "a", "b", None)} == {"many": 40, "a": 2, "b": 2, None: 0}
    assert len(compared) < 100 and len(compared) + once.count() == len(keys)
    crowded, _ = split_repeats(df, "k", words=1)  # the filter lets unique values pass, never holds back repeated ones
    assert crowded.where(F.col("k").isin("many", "a", "b")).count() == 44
    flagged = flag_repeated(df, "k", "rep")
    assert flagged.count() == len(keys) and flagged.where("rep").count() == 44


def test_only_rows_whose_key_may_be_missing_are_joined_with_a_lookup(spark):
    # Made-up rows: 300 keys of the lookup ten times each, one missing key 40 times, one once, three NULLs.
    keys = [f"k{i % 300}" for i in range(3000)] + ["lost"] * 40 + ["gone"] + [None] * 3
    df = spark.createDataFrame(list(enumerate(keys)), "row_id long, k string")
    lookup = spark.createDataFrame([(f"k{i}",) for i in range(400)] + [("k1",), (None,)], "id string")
    for hot_rows in (10**6, 5):
        flagged = flag_held(df, "k", lookup, "id", "held", hot_rows)
        assert sorted(r.row_id for r in flagged.where("held").collect()) == list(range(3000))
        assert sorted(r.row_id for r in flagged.where("not held").collect()) == list(range(3000, 3044))
    assert flag_held(df, "k", lookup.limit(0), "id", "held").where("held").count() == 0


def test_hot_key_rows_spread_over_salts(spark):
    # Made-up rows: one key holds most rows, others are rare, some keys are NULL.
    rows = [(i, "hot" if i % 10 else f"k{i}") for i in range(4000)] + [(5000 + i, None) for i in range(400)]
    big = spark.createDataFrame(rows, "id long, k string")
    small = spark.createDataFrame([("hot", 1), ("k10", 2)], "sk string, v int")
    joined = salted_join(big, small, "k", "sk", "left", hot_keys(big, "k", hot_rows=1000), salts=8)
    assert joined.count() == big.count()
    assert joined.where(F.col("v") == 1).count() == 3600
    assert joined.where(F.col("v") == 2).count() == 1
    anti = salted_join(big, small, "k", "sk", "left_anti", hot_keys(big, "k", hot_rows=1000), salts=8)
    assert anti.count() == 4000 - 3600 - 1 + 400


def test_parse_with_every_file_hot(spark):
    from rowaudit.sources import upload_csv
    lines = read_table(spark, SF, "upload_lines")
    a = upload_csv.typed(upload_csv.parse(lines))
    b = upload_csv.typed(upload_csv.parse(lines, hot_rows=10))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_outliers_with_every_employee_hot(spark):
    from rowaudit.operators import profile
    ts = read_table(spark, SF, "timesheets")
    a = profile.robust_outliers(ts, "employee_id", "hours_worked", "row_id")
    b = profile.robust_outliers(ts, "employee_id", "hours_worked", "row_id", hot_rows=5)
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
