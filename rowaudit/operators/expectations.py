"""Expectations: metrics and pass/fail verdicts per rule, and suites of rules.

An expectation suite is configuration, one row per rule, so it is read to the
driver once and turned into a plan. The data never leaves the executors:

* every ``not_null``, ``between`` and ``in_set`` rule on one table is counted by a
  single ``agg`` of ``count_if`` expressions, so ten rules cost one scan;
* a table with more than ``COMPILED_RULES`` such rules gets them as data instead: one array
  of rules per column, which each row's value is held against, so that the plan does not
  grow with the rules;
* each ``unique`` rule is one ``groupBy`` of its column, combined map-side, whose
  group counts give the missing and repeated rows;
* samples keep the 20 smallest ``row_id`` per rule with a ``row_number`` limit that
  Spark applies partially before the shuffle, so a rule that fails on every row still
  moves at most 20 rows per task.

Metrics follow one convention throughout: ``n`` rows, ``m`` missing rows, ``u``
unexpected rows. ``not_null`` has no missing rows and divides by ``n``; the other
kinds divide by ``n - m``. Each division happens before the ``* 100``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowaudit.functions.columns import is_missing, percent, present_double, round2, safe_ratio
from rowaudit.operators.joins import HOT_KEY_ROWS, salted_join, split_repeats

KINDS = ("not_null", "unique", "between", "in_set")

# Unexpected rows kept per rule as examples.
SAMPLE_SIZE = 20
# Up to so many row-level rules on a table are compiled into expressions of their own.
COMPILED_RULES = 50


@dataclass(frozen=True)
class Expectation:
    suite_name: str
    table_name: str
    position: int
    kind: str
    column_name: str
    min_value: float | None = None
    max_value: float | None = None
    strict_min: bool = False
    strict_max: bool = False
    value_set: tuple[str, ...] | None = None
    mostly: float = 1.0


def load_suite(suite_table: DataFrame, suites: Sequence[str] | None = None,
               tables: Sequence[str] | None = None) -> list[Expectation]:
    """Read expectation rows (configuration, bounded) into ``Expectation`` objects.

    Repeated rows of one (suite_name, position) are copies and are read once.
    """
    df = suite_table
    if suites is not None:
        df = df.where(F.col("suite_name").isin(list(suites)))
    if tables is not None:
        df = df.where(F.col("table_name").isin(list(tables)))
    rows = df.dropDuplicates(["suite_name", "position"]).collect()
    out = []
    for r in sorted(rows, key=lambda r: (r["suite_name"], r["position"])):
        if r["kind"] not in KINDS:
            raise ValueError(f"unknown expectation kind {r['kind']!r} in {r['suite_name']}#{r['position']}")
        vs = r["value_set"]
        out.append(Expectation(
            suite_name=r["suite_name"], table_name=r["table_name"], position=int(r["position"]),
            kind=r["kind"], column_name=r["column_name"],
            min_value=r["min_value"], max_value=r["max_value"],
            strict_min=bool(r["strict_min"]), strict_max=bool(r["strict_max"]),
            value_set=tuple(vs) if vs is not None else None, mostly=float(r["mostly"])))
    return out


def validate_config(expectations: Sequence[Expectation], tables: Mapping[str, DataFrame]) -> None:
    """Raise before any job runs if a rule names an unknown table or column."""
    for e in expectations:
        if e.table_name not in tables:
            raise ValueError(f"{e.suite_name}#{e.position}: unknown table {e.table_name!r}")
        if e.column_name not in tables[e.table_name].columns:
            raise ValueError(f"{e.suite_name}#{e.position}: unknown column {e.column_name!r} "
                             f"in table {e.table_name!r}")
        if e.kind == "in_set" and e.value_set is not None and any(v is None for v in e.value_set):
            raise ValueError(f"{e.suite_name}#{e.position}: value_set must not contain NULL")


def _dtype(df: DataFrame, column: str) -> T.DataType:
    return df.schema[column].dataType


def _as_text(c: Column, dtype: T.DataType) -> Column:
    """Values compared with ``value_set`` as text; booleans become 'true' / 'false'."""
    return c if isinstance(dtype, T.StringType) else c.cast("string")


def missing_predicate(e: Expectation, df: DataFrame) -> Column:
    """Rows that a rule does not evaluate. ``not_null`` evaluates every row."""
    c, dt = F.col(e.column_name), _dtype(df, e.column_name)
    if e.kind == "not_null":
        return F.lit(False)
    if e.kind == "between":
        return present_double(c).isNull()
    return c.isNull()


def unexpected_predicate(e: Expectation, df: DataFrame, repeated_flag: str | None = None) -> Column:
    """Never-NULL row predicate for an unexpected row of rule ``e``.

    For ``unique`` the caller supplies ``repeated_flag``, a column that marks rows whose
    value occurs in two or more non-NULL rows.
    """
    c, dt = F.col(e.column_name), _dtype(df, e.column_name)
    if e.kind == "not_null":
        return is_missing(c, dt)
    if e.kind == "unique":
        if repeated_flag is None:
            raise ValueError("unique rules need the repeated-value flag")
        return F.col(repeated_flag)
    if e.kind == "between":
        v = present_double(c)
        bad = F.lit(False)
        if e.min_value is not None:
            lo = F.lit(float(e.min_value))
            bad = bad | ((v <= lo) if e.strict_min else (v < lo))
        if e.max_value is not None:
            hi = F.lit(float(e.max_value))
            bad = bad | ((v >= hi) if e.strict_max else (v > hi))
        return F.coalesce(bad & v.isNotNull(), F.lit(False))
    values = list(e.value_set or ())
    text = _as_text(c, dt)
    inside = text.isin(values) if values else F.lit(False)
    return F.coalesce(text.isNotNull() & ~inside, F.lit(False))


def _config_columns(e: Expectation) -> list[Column]:
    return [F.lit(e.suite_name).alias("suite_name"), F.lit(e.table_name).alias("table_name"),
            F.lit(e.position).cast("int").alias("position"), F.lit(e.kind).alias("kind"),
            F.lit(e.column_name).alias("column_name")]


def _count_rows(df: DataFrame, rules: Sequence[Expectation], by: Sequence[str] = ()) -> DataFrame:
    """One aggregate for all row-level rules of one table; one output row per rule (and group)."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, e in enumerate(rules):
        aggs.append(F.count_if(missing_predicate(e, df)).alias(f"__m{i}"))
        aggs.append(F.count_if(unexpected_predicate(e, df)).alias(f"__u{i}"))
    one = df.groupBy(*by).agg(*aggs)
    structs = [F.struct(*_config_columns(e),
                        F.col("__n").alias("element_count"),
                        (F.lit(None).cast("long") if e.kind == "not_null" else F.col(f"__m{i}"))
                        .alias("missing_count"),
                        F.col(f"__u{i}").alias("unexpected_count"))
               for i, e in enumerate(rules)]
    return one.select(*by, F.inline(F.array(*structs)))


_RULE = "array<struct<no:int,kind:string,low:double,high:double,strict_low:boolean,strict_high:boolean,allowed:array<string>>>"
_STATS = ("element_count", "missing_count", "unexpected_count")


def rule_table(spark: SparkSession, rules: Sequence[Expectation]) -> DataFrame:
    """The rules as a small table: ``no`` numbers them in the given order. Configuration, so small."""
    rows = [(i, e.suite_name, e.table_name, e.position, e.kind, e.column_name, e.min_value, e.max_value, e.strict_min,
             e.strict_max, list(e.value_set) if e.value_set is not None else None, float(e.mostly)) for i, e in enumerate(rules)]
    return spark.createDataFrame(rows, "no int, suite_name string, table_name string, position int, kind string, column_name string, "
                                       "min_value double, max_value double, strict_min boolean, strict_max boolean, "
                                       "value_set array<string>, mostly double")


def _broken(rules: Sequence[tuple[int, Expectation]], df: DataFrame) -> Column:
    """Numbers of the given rules, all on one column, that a row breaks; the rules are one literal."""
    first = rules[0][1]
    listed = F.from_json(F.lit(json.dumps([
        {"no": i, "kind": e.kind, "low": e.min_value, "high": e.max_value, "strict_low": e.strict_min,
         "strict_high": e.strict_max, "allowed": list(e.value_set or ())} for i, e in rules])), _RULE)
    c, dtype = F.col(first.column_name), _dtype(df, first.column_name)
    missing, text = is_missing(c, dtype), _as_text(c, dtype)
    number = present_double(c) if any(e.kind == "between" for _, e in rules) else F.lit(None).cast("double")
    outside = lambda r: (F.coalesce(F.when(r.strict_low, number <= r.low).otherwise(number < r.low), F.lit(False))
                         | F.coalesce(F.when(r.strict_high, number >= r.high).otherwise(number > r.high), F.lit(False)))
    unexpected = lambda r: (F.when(r.kind == "not_null", missing).when(r.kind == "between", outside(r))
                            .otherwise(text.isNotNull() & ~F.coalesce(F.array_contains(r.allowed, text), F.lit(False))))
    return F.transform(F.filter(listed, unexpected), lambda r: r.no)


def _count_rules_as_data(df: DataFrame, rules: Sequence[Expectation], by: Sequence[str] = ()) -> DataFrame:
    """As ``_count_rows``, with a plan whose size depends on the columns and not on the rules.

    Rows and missing values are counted per column and kind of rule; broken rules are counted by
    their number, combined on each task.
    """
    columns: dict[str, list[tuple[int, Expectation]]] = {}
    for i, e in enumerate(rules):
        columns.setdefault(e.column_name, []).append((i, e))
    kinds = {(e.column_name, e.kind): e for e in rules}
    base = df.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"), *[
        F.count_if(missing_predicate(e, df)).alias(f"__m{i}") for i, e in enumerate(kinds.values())])
    per_kind = base.select(*by, F.inline(F.array(*[
        F.struct(F.lit(e.column_name).alias("column_name"), F.lit(e.kind).alias("kind"), F.col("__n").alias("element_count"),
                 (F.lit(None).cast("long") if e.kind == "not_null" else F.col(f"__m{i}")).alias("missing_count"))
        for i, e in enumerate(kinds.values())])))
    table = rule_table(df.sparkSession, rules)
    expected = per_kind.join(F.broadcast(table.select("no", "column_name", "kind")), ["column_name", "kind"]).select(
        *by, "no", "element_count", "missing_count", F.lit(0).cast("long").alias("unexpected_count"))
    broken = df.select(*by, F.explode(F.concat(*[_broken(own, df) for own in columns.values()])).alias("no")).groupBy(*by, "no").agg(
        F.count(F.lit(1)).alias("unexpected_count"))
    both = expected.unionByName(broken, allowMissingColumns=True).groupBy(*by, "no").agg(
        F.max("element_count").alias("element_count"), F.max("missing_count").alias("missing_count"),
        F.sum("unexpected_count").alias("unexpected_count"))
    named = table.select("no", "suite_name", "table_name", "position", "kind", "column_name")
    return both.join(F.broadcast(named), "no").select(*by, *named.columns[1:], *_STATS)


def _count_unique(df: DataFrame, e: Expectation, by: Sequence[str] = ()) -> DataFrame:
    """Group counts of one column; repeated non-NULL values give the unexpected rows.

    Both steps are ``groupBy`` aggregates, so a hot value is combined on each task first.
    """
    groups = df.groupBy(*by, F.col(e.column_name).alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    one = groups.groupBy(*by).agg(
        F.coalesce(F.sum("__c"), F.lit(0)).cast("long").alias("element_count"),
        F.coalesce(F.sum(F.when(F.col("__v").isNull(), F.col("__c"))), F.lit(0)).cast("long")
        .alias("missing_count"),
        F.coalesce(F.sum(F.when(F.col("__v").isNotNull() & (F.col("__c") > 1), F.col("__c"))),
                   F.lit(0)).cast("long").alias("unexpected_count"))
    return one.select(*by, *_config_columns(e), "element_count", "missing_count", "unexpected_count")


def raw_counts(expectations: Sequence[Expectation], tables: Mapping[str, DataFrame],
               by: Sequence[str] = ()) -> DataFrame:
    """``(suite_name, table_name, position, kind, column_name, element_count, missing_count,
    unexpected_count)`` for every rule, one scan per table plus one shuffle per ``unique`` rule.

    With ``by``, every rule is evaluated on each group of the table separately
    (uniqueness within the group) and the group columns lead the output.
    """
    validate_config(expectations, tables)
    parts: list[DataFrame] = []
    by_table: dict[str, list[Expectation]] = {}
    for e in expectations:
        by_table.setdefault(e.table_name, []).append(e)
    for name, rules in by_table.items():
        df = tables[name]
        row_level = [e for e in rules if e.kind != "unique"]
        if row_level:
            count = _count_rows if len(row_level) <= COMPILED_RULES else _count_rules_as_data
            parts.append(count(df, row_level, by))
        parts.extend(_count_unique(df, e, by) for e in rules if e.kind == "unique")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_COUNT_COLUMNS = ("suite_name", "table_name", "position", "kind", "column_name", "element_count",
                  "missing_count", "unexpected_count")


def metrics(counts: DataFrame) -> DataFrame:
    """Add percentages to raw counts, as in the validation results."""
    n, m, u = F.col("element_count"), F.col("missing_count"), F.col("unexpected_count")
    evaluated = F.when(F.col("kind") == "not_null", n).otherwise(n - m)
    extra = [c for c in counts.columns if c not in _COUNT_COLUMNS]
    return counts.select(
        *extra, "suite_name", "table_name", "position", "kind", "column_name", "element_count",
        "missing_count", percent(m, n).alias("missing_percent"),
        "unexpected_count", percent(u, evaluated).alias("unexpected_percent"),
        percent(u, n).alias("unexpected_percent_total"))


def with_mostly(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Attach each rule's ``mostly`` from the small table of rules."""
    table = rule_table(df.sparkSession, expectations).select("suite_name", "position", "mostly")
    return df.join(F.broadcast(table), ["suite_name", "position"], "left").select(*df.columns, "mostly")


def verdicts(metric_rows: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Pass when nothing was evaluated or the passing share of evaluated rows is ``>= mostly``."""
    n, m, u = F.col("element_count"), F.col("missing_count"), F.col("unexpected_count")
    df = with_mostly(metric_rows, expectations)
    evaluated = F.when(F.col("kind") == "not_null", n).otherwise(n - m)
    share = safe_ratio(F.col("evaluated_count") - u, F.col("evaluated_count"))
    return (df.withColumn("evaluated_count", evaluated.cast("long"))
            .withColumn("success", (F.col("evaluated_count") == 0) | F.coalesce(share >= F.col("mostly"),
                                                                                 F.lit(False))))


def suite_verdicts(verdict_rows: DataFrame) -> DataFrame:
    """One row per suite: its table, row count, rule count, passes, failures and verdict."""
    return (verdict_rows.groupBy("suite_name", "table_name")
            .agg(F.max("element_count").alias("row_count"),
                 F.count(F.lit(1)).cast("int").alias("expectations"),
                 F.count_if(F.col("success")).cast("int").alias("passed"),
                 F.count_if(~F.col("success")).cast("int").alias("failed"))
            .withColumn("success", F.col("failed") == 0))


def summary(verdict_rows: DataFrame) -> DataFrame:
    """Flat report table: verdict, unexpected count and rounded percentage, NULL shown as 0."""
    return verdict_rows.select(
        "suite_name", "position", "kind", "column_name", "success",
        F.coalesce(F.col("unexpected_count"), F.lit(0)).cast("long").alias("unexpected_count"),
        F.coalesce(round2(F.col("unexpected_percent")), F.lit(0.0)).alias("unexpected_percent"))


# Row-level results: which rows each rule counts as unexpected.

def _value_columns(df: DataFrame, column: str) -> tuple[Column, Column]:
    dt, c = _dtype(df, column), F.col(column)
    if isinstance(dt, T.StringType):
        return c, F.lit(None).cast("double")
    if isinstance(dt, T.BooleanType):
        return c.cast("string"), F.lit(None).cast("double")
    if isinstance(dt, T.NumericType):
        return F.lit(None).cast("string"), present_double(c)
    return c.cast("string"), F.lit(None).cast("double")


def _flag_counted(df: DataFrame, column: str, flag: str, hot_rows: int) -> DataFrame:
    """Add ``flag`` by counting the values and joining the repeated ones back to every row.

    The join is salted, so a value held by a large share of the rows is spread over many tasks.
    """
    key = f"__{flag}_key"
    counts = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(key))
              .agg(F.count(F.lit(1)).alias("__reps")).where(F.col("__reps") > 1))
    reps = counts.select(key, F.lit(True).alias(f"__{flag}_hit"))
    hot = counts.where(F.col("__reps") >= hot_rows).select(F.col(key).alias("__hot_key"))
    joined = salted_join(df, reps, column, key, "left", hot)
    return (joined.withColumn(flag, F.coalesce(F.col(f"__{flag}_hit"), F.lit(False)))
            .drop(key, f"__{flag}_hit"))


def flag_repeated(df: DataFrame, column: str, flag: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add ``flag``: the non-NULL value of ``column`` occurs in two or more rows.

    Only rows whose value may be repeated are shuffled, to settle it by an exact count. ``df`` is
    read several times, so a costly one should be stored first.
    """
    again, once = split_repeats(df, column)
    return _flag_counted(again, column, flag, hot_rows).unionByName(once.withColumn(flag, F.lit(False)))


def repeated_rows(df: DataFrame, column: str, flag: str) -> DataFrame:
    """The rows whose non-NULL value of ``column`` occurs in two or more rows, with ``flag`` set."""
    again, _ = split_repeats(df, column)
    return _flag_counted(again, column, flag, HOT_KEY_ROWS).where(F.col(flag))


def unexpected_rows(df: DataFrame, expectations: Sequence[Expectation], order_column: str = "row_id",
                    carry: Sequence[str] = ()) -> DataFrame:
    """One row per (rule, unexpected row) for rules on one table, without sampling.

    Columns: suite_name, position, the order column, ``carry`` columns, value and number.
    """
    validate_config(expectations, {expectations[0].table_name: df} if expectations else {})
    row_level = [e for e in expectations if e.kind != "unique"]
    parts = [_hits(df, row_level, None, order_column, carry)] if row_level or not expectations else []
    parts += [_hits(repeated_rows(df, e.column_name, "__repeated"), [e], "__repeated", order_column, carry)
              for e in expectations if e.kind == "unique"]
    return reduce(DataFrame.unionByName, parts)


def _hits(t: DataFrame, expectations: Sequence[Expectation], flag: str | None, order_column: str,
          carry: Sequence[str]) -> DataFrame:
    """One row per rule and row of ``t`` that the rule finds unexpected, in one scan."""
    hits = []
    for e in expectations:
        value, number = _value_columns(t, e.column_name)
        hits.append(F.when(unexpected_predicate(e, t, flag),
                           F.struct(F.lit(e.suite_name).alias("suite_name"),
                                    F.lit(e.position).cast("int").alias("position"),
                                    value.alias("value"), number.alias("number"))))
    exploded = t.select(order_column, *carry,
                        F.explode(F.filter(F.array(*hits), lambda h: h.isNotNull())).alias("__hit"))
    return exploded.select("__hit.suite_name", "__hit.position", order_column, *carry,
                           "__hit.value", "__hit.number")


def samples(failures: DataFrame, order_column: str = "row_id", size: int = SAMPLE_SIZE) -> DataFrame:
    """The ``size`` unexpected rows with the smallest order value, per rule, ranked from 1."""
    w = Window.partitionBy("suite_name", "position").orderBy(order_column)
    return (failures.withColumn("sample_rank", F.row_number().over(w))
            .where(F.col("sample_rank") <= size)
            .select("suite_name", "position", F.col("sample_rank").cast("int").alias("sample_rank"),
                    order_column, "value", "number"))


def sample_value_counts(sample_rows: DataFrame) -> DataFrame:
    """Frequencies of each (value, number) within a rule's sample; NULL pairs form one entry.

    Ranked by count descending, then numbers numerically and text in binary order, NULL last.
    """
    counts = sample_rows.groupBy("suite_name", "position", "value", "number").agg(
        F.count(F.lit(1)).alias("sample_count"))
    w = Window.partitionBy("suite_name", "position").orderBy(
        F.col("sample_count").desc(), F.col("number").asc_nulls_last(), F.col("value").asc_nulls_last())
    return counts.select("suite_name", "position",
                         F.row_number().over(w).cast("int").alias("value_rank"),
                         "value", "number", "sample_count")
