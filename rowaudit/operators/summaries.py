"""Summaries of the checks: rollup, ranking, findings digest, per-row labels and rates.

All row-level checks are evaluated together as boolean columns of one projection,
so the rollup and the grouped rates read the table once and aggregate partially
on each task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.functions import rules
from rowaudit.functions.columns import percent
from rowaudit.operators import findings
from rowaudit.operators.checks import duplicate_keys
from rowaudit.operators.expectations import flag_repeated

DUP_FLAG = "__repeated_record_id"


def fail_column(check_name: str) -> str:
    return f"fails_{check_name}"


def with_check_failures(ts: DataFrame, campuses: DataFrame) -> DataFrame:
    """Add one never-NULL boolean per check: does this row fail it?

    A row fails the duplicate check when its non-NULL record_id is carried by two or
    more rows; every other check fails exactly the rows that check returns.
    """
    t = preset.with_campus_flag(ts, campuses)
    t = flag_repeated(t, "record_id", DUP_FLAG)
    return t.withColumns({
        fail_column(c.name): (F.col(DUP_FLAG) if c.fails is None else rules.flag(c.fails())) for c in preset.CHECKS
    })


def _check_rows(counts: dict[str, Column]) -> Column:
    return F.array(*[F.struct(F.lit(c.no).alias("check_no"), F.lit(c.name).alias("check_name"),
                              counts[c.name].alias("failing_rows"))
                     for c in preset.CHECKS if c.name in counts])


def defect_rollup(ts: DataFrame, campuses: DataFrame) -> DataFrame:
    """``(check_no, check_name, failing_rows)``: eight rows, zeros included.

    The seven row-level checks share one scan and one global aggregate; the duplicate
    check counts keys (the NULL key counts as one) with a map-side-combined ``groupBy``.
    """
    t = preset.with_campus_flag(ts, campuses)
    row_level = [c for c in preset.CHECKS if c.fails is not None]
    agg = t.agg(*[F.count_if(c.fails()).alias(c.name) for c in row_level])
    rows = agg.select(F.inline(_check_rows({c.name: F.col(c.name) for c in row_level})))
    first = preset.CHECKS[0]
    dups = (duplicate_keys(ts, ["record_id"]).agg(F.count(F.lit(1)).alias("failing_rows"))
            .select(F.lit(first.no).alias("check_no"), F.lit(first.name).alias("check_name"),
                    "failing_rows"))
    return dups.unionByName(rows)


def ranked_defects(rollup: DataFrame) -> DataFrame:
    """Rank the eight rollup rows by failing rows, largest first; ties keep check order."""
    titles = F.element_at(F.array(*[F.lit(t) for t in preset.CHECK_TITLES]), F.col("check_no"))
    w = Window.orderBy(F.col("failing_rows").desc(), F.col("check_no"))
    return rollup.select(F.row_number().over(w).cast("int").alias("rank"), "check_no", "check_name",
                         titles.alias("title"), "failing_rows")


def digest_order(check_no: int) -> list[Column]:
    """How the findings report orders a check's rows before taking the first five (the pay
    check, ordered by its unrounded difference, is handled in ``first_rows``)."""
    if check_no == 1:
        return [F.col("occurrence_count").desc(), F.col("record_id").desc_nulls_last()]
    return [F.col("row_id").asc()]


def first_rows(rows: DataFrame, check_no: int, limit: int = 5) -> DataFrame:
    """The first ``limit`` result rows of one check, in report order, with positions 1..limit.

    ``orderBy().limit()`` keeps ``limit`` rows per task before merging, so the work is a scan
    of the check's rows and a tiny final sort.
    """
    out_cols = rows.columns
    if check_no == 5:
        rows = rows.withColumn("__d", F.col("calculated_pay") - F.col("hours_worked") * F.col("hourly_rate"))
        order = [F.abs(F.col("__d")).desc(), F.col("row_id").asc()]
    else:
        order = digest_order(check_no)
    top = rows.orderBy(*order).limit(limit)
    return top.select(
        F.lit(check_no).alias("check_no"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        (F.col("row_id") if "row_id" in out_cols else F.lit(None).cast("long")).alias("row_id"),
        F.col("record_id"),
        F.to_json(F.struct(*[F.col(x) for x in out_cols])).alias("row_json"))


def digest(check_rows: dict[str, DataFrame], totals: DataFrame, limit: int = 5) -> DataFrame:
    """Per check: its total failing rows and first ``limit`` rows; an empty check gives one row.

    ``check_rows`` maps check names to their result rows and ``totals`` is the rollup
    ``(check_no, check_name, failing_rows)``.
    """
    listed = None
    for c in preset.CHECKS:
        part = first_rows(check_rows[c.name], c.no, limit)
        listed = part if listed is None else listed.unionByName(part)
    return with_titles(totals, listed, limit)


def with_titles(totals: DataFrame, listed: DataFrame, limit: int) -> DataFrame:
    """The digest's rows: each check's title and total beside its ``listed`` rows, if any."""
    titles = F.element_at(F.array(*[F.lit(t) for t in preset.CHECK_TITLES]), F.col("check_no"))
    heads = totals.select(F.col("check_no").cast("int").alias("check_no"), titles.alias("title"),
                          F.col("failing_rows").alias("rows_returned"))
    return (heads.join(listed, "check_no", "left")
            .select("check_no", "title", "rows_returned", (F.col("rows_returned") > limit).alias("truncated"),
                    "position", "row_id", "record_id", "row_json"))


def findings_digest(ts: DataFrame, campuses: DataFrame, limit: int = 5) -> DataFrame:
    """Per check: total failing rows and its first ``limit`` result rows as JSON.

    All row-level checks share one scan for the rows and one for the totals; each task keeps
    ``limit`` rows per check before anything is shuffled.
    """
    return with_titles(defect_rollup(ts, campuses), findings.first(findings.all_findings(ts, campuses), limit), limit)


def failed_checks() -> Column:
    """The names of the checks a row fails, in rollup order, over the columns of ``with_check_failures``."""
    return F.array_compact(F.array(*[F.when(F.col(fail_column(n)), F.lit(n)) for n in preset.CHECK_NAMES]))


def row_defect_labels(failures: DataFrame) -> DataFrame:
    """Per row: the names of the checks it fails, in rollup order, and how many."""
    return failures.select("row_id", "record_id", failed_checks().alias("failed_checks"),
                           F.size(failed_checks()).cast("int").alias("defect_count"))


def rates_by(failures: DataFrame, group: Column, group_name: str, keep_zero: bool = True) -> DataFrame:
    """Per group value and check: rows in the group, failing rows and the failing percentage.

    One ``groupBy`` with partial aggregation, so a hot group value is reduced on every
    task before it is shuffled.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(fail_column(n))).alias(f"__f{i}") for i, n in enumerate(preset.CHECK_NAMES)]
    grouped = failures.groupBy(group.alias(group_name)).agg(*aggs)
    per_check = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"__f{i}").alias("failing_rows"))
                          for i, n in enumerate(preset.CHECK_NAMES)])
    out = grouped.select(group_name, "rows", F.inline(per_check))
    if not keep_zero:
        out = out.where(F.col("failing_rows") > 0)
    return out.select(group_name, "check_name", "rows", "failing_rows",
                      percent(F.col("failing_rows"), F.col("rows")).alias("failing_percent"))


# Stop-ship rules, in report order.
BLOCKERS = ("null_record_id", "duplicate_record_id", "missing_hourly_rate", "pay_not_reconciled")


def blockers(repeated: str) -> Column:
    """The stop-ship rules a row fails, in order; ``repeated`` marks rows of repeated record_ids."""
    return F.array_compact(F.array(
        F.when(F.col("record_id").isNull(), F.lit(BLOCKERS[0])),
        F.when(F.col(repeated), F.lit(BLOCKERS[1])),
        F.when(rules.fails_missing(["hourly_rate"], []), F.lit(BLOCKERS[2])),
        F.when(~rules.reconciles_flag("calculated_pay", "hours_worked", "hourly_rate"), F.lit(BLOCKERS[3]))))


def with_blockers(ts: DataFrame) -> DataFrame:
    """Add ``blockers``: the stop-ship rules a row fails, in order (empty when none)."""
    return flag_repeated(ts, "record_id", DUP_FLAG).withColumn("blockers", blockers(DUP_FLAG)).drop(DUP_FLAG)


def clean_rows(failures: DataFrame) -> DataFrame:
    """Rows that fail no check, whose two rule flags hold and whose campus and status are set."""
    ok = F.lit(True)
    for n in preset.CHECK_NAMES:
        ok = ok & ~F.col(fail_column(n))
    ok = (ok & rules.reconciles_flag("calculated_pay", "hours_worked", "hourly_rate")
          & rules.sequence_flag("submitted_date", "approved_date")
          & F.col("campus").isNotNull() & F.col("pay_status").isNotNull())
    return failures.where(ok)


def check_counts_from_rows(rows: dict[str, DataFrame], order: Sequence[str] = preset.CHECK_NAMES) -> DataFrame:
    """Rollup-shaped counts from stored check outputs (used to prove the stored tables agree)."""
    parts = [df.agg(F.count(F.lit(1)).alias("failing_rows")).select(
        F.lit(i + 1).alias("check_no"), F.lit(n).alias("check_name"), "failing_rows")
        for i, (n, df) in enumerate((n, rows[n]) for n in order)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
