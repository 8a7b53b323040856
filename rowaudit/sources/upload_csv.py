"""Uploaded CSV files, stored one physical line per row, parsed and typed with Spark.

Upload lines arrive as rows ``(upload_id, line_no, line, received_at)``; line 0 of an
upload is its header. Parsing is a handful of JVM-side expressions:

* a possessive regular expression splits a line into fields (commas inside double
  quotes are literal, a doubled quote is one quote) and a ``transform`` unquotes them;
* each file's header binds fields to columns by name, so column order and extra
  columns do not matter;
* per-file verdicts (missing column, wrong field count, malformed number) come from
  one ``groupBy(upload_id)`` that reuses the partitioning of the header join.

Delivering a file twice repeats its rows exactly; ``(upload_id, line_no)`` identifies a
line, so repeats are dropped first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.operators.joins import HOT_KEY_ROWS

# One CSV field after its comma: a quoted field (quotes doubled inside) or a run of
# non-comma characters. The line is split with a comma put in front of it, so every
# match consumes at least that comma (an empty leading field is not skipped), and the
# possessive quantifiers keep long fields from recursing in the regex engine.
CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
# A decimal number: optional sign, digits with an optional fraction, optional exponent,
# optional surrounding spaces. No thousands separators.
DECIMAL_NUMBER = r"^ *[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)? *\z"

REQUIRED = preset.TIMESHEET_COLUMNS
NUMERIC = preset.NUMERIC_COLUMNS

REASON_MISSING_COLUMN = "missing_column"
REASON_FIELD_COUNT = "bad_field_count"
REASON_BAD_NUMBER = "bad_number"
REASON_NO_DATA = "no_data_lines"


def without_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(line: Column) -> Column:
    """Array of unquoted fields of one CSV line."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1), unquote)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (upload_id, line_no); a redelivered file adds nothing."""
    return lines.dropDuplicates(["upload_id", "line_no"])


def _headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 0).select(
        F.col("upload_id").alias("__hid"), split_fields(without_cr(F.col("line"))).alias("header"),
        F.col("line").endswith("\r").alias("crlf"))


def _bound(header: Column, fields: Column, name: str) -> Column:
    idx = F.array_position(header, F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at(fields, idx))


def malformed_number(text: Column) -> Column:
    """Non-empty text that is not a decimal number (never NULL for present text)."""
    return (text != F.lit("")) & ~text.rlike(DECIMAL_NUMBER)


def parse(lines: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every non-empty data line with its file's verdict and its 13 fields as text.

    Columns: upload_id, line_no, received_at, the 13 timesheet fields, ``reason``
    (NULL when the file loads) and ``detail``. Lines are dealt out once, by file and block of
    ``hot_rows`` line numbers, so one very large file is spread over many tasks; repeats are dropped
    and lines meet their file's header and verdict, copied for each block, where they are.
    """
    block = F.floor(F.col("line_no") / F.lit(hot_rows)).cast("int")
    last = lines.groupBy(F.col("upload_id").alias("__file")).agg(F.max(block).alias("__last"))

    def per_block(files: DataFrame, key: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.greatest(F.col("__last"), F.lit(0))))
        return files.join(last, F.col(key) == F.col("__file")).withColumn("__of", every).drop("__file", "__last")

    data = (lines.where(F.col("line_no") > 0).withColumn("__block", block).repartition("upload_id", "__block")
            .dropDuplicates(["upload_id", "__block", "line_no"])
            .withColumn("__clean", without_cr(F.col("line")))
            .where(F.col("__clean") != F.lit(""))
            .withColumn("__fields", split_fields(F.col("__clean"))))
    headers = per_block(_headers(distinct_lines(lines)), "__hid")
    joined = data.join(headers, (F.col("upload_id") == F.col("__hid")) & (F.col("__block") == F.col("__of")), "left")
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    bound = {c: _bound(header, F.col("__fields"), c) for c in REQUIRED}
    wide = joined.select("upload_id", "__block", "line_no", "received_at", header.alias("header"),
                         (F.size("__fields") != F.size(header)).alias("__bad_count"),
                         *[v.alias(c) for c, v in bound.items()])
    bad_num = [F.coalesce(malformed_number(F.col(c)), F.lit(False)) for c in NUMERIC]
    first_bad_value = F.coalesce(*[F.when(b, F.col(c)) for b, c in zip(bad_num, NUMERIC)])
    wide = wide.withColumns({"__bad_num": bad_num[0] | bad_num[1] | bad_num[2],
                             "__bad_value": first_bad_value})
    verdicts = per_block(file_verdicts(wide).withColumnRenamed("upload_id", "__vid"), "__vid")
    return (wide.join(verdicts, (F.col("upload_id") == F.col("__vid")) & (F.col("__block") == F.col("__of")), "left")
            .drop("__vid", "__of", "__block", "__bad_count", "__bad_num", "__bad_value"))


def missing_columns(header: Column) -> Column:
    """The required columns that a header lacks, in table order."""
    return F.filter(F.array(*[F.lit(c) for c in REQUIRED]), lambda c: ~F.array_contains(header, c))


def missing_detail(missing: Column) -> Column:
    return F.concat(F.lit("missing columns: "), F.array_join(missing, ", "))


def file_verdicts(wide: DataFrame) -> DataFrame:
    """Per upload: why it cannot be loaded (NULL when it can) and a detail text."""
    agg = wide.groupBy("upload_id").agg(
        F.first("header").alias("__header"),
        F.min(F.when(F.col("__bad_count"), F.col("line_no"))).alias("__count_line"),
        F.min(F.when(F.col("__bad_num"), F.struct("line_no", "__bad_value"))).alias("__num"))
    missing = missing_columns(F.col("__header"))
    reason = (F.when(F.size(missing) > 0, F.lit(REASON_MISSING_COLUMN))
              .when(F.col("__count_line").isNotNull(), F.lit(REASON_FIELD_COUNT))
              .when(F.col("__num").isNotNull(), F.lit(REASON_BAD_NUMBER)))
    detail = (F.when(F.size(missing) > 0, missing_detail(missing))
              .when(F.col("__count_line").isNotNull(),
                    F.concat(F.lit("line "), F.col("__count_line").cast("string"),
                             F.lit(": field count differs from the header")))
              .when(F.col("__num").isNotNull(),
                    F.concat(F.lit("line "), F.col("__num.line_no").cast("string"),
                             F.lit(": malformed number '"), F.col("__num.__bad_value"), F.lit("'"))))
    return agg.select("upload_id", reason.alias("reason"), detail.alias("detail"))


def text_rows(parsed: DataFrame) -> DataFrame:
    """Rows of files whose header has every column and whose lines match its field count."""
    ok = F.col("reason").isNull() | (F.col("reason") == REASON_BAD_NUMBER)
    return parsed.where(ok).select("upload_id", "line_no", *REQUIRED)


def typed(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of loadable files with numbers typed: '' is NULL, campus '' is NULL, text kept."""
    typed_cols = {}
    for c in REQUIRED:
        if c in NUMERIC:
            typed_cols[c] = F.when(F.col(c) != F.lit(""), F.trim(F.col(c)).cast("double"))
        elif c == "campus":
            typed_cols[c] = F.when(F.col(c) != F.lit(""), F.col(c))
        else:
            typed_cols[c] = F.col(c)
    return parsed.where(F.col("reason").isNull()).select(
        "upload_id", "line_no", *[typed_cols[c].alias(c) for c in REQUIRED], *keep)


def rejections(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every upload that loads no rows, with the reason and a detail for the sender.

    The header is judged by itself, so a file without data lines can lack columns too.
    """
    header = F.max(F.when(F.col("line_no") == 0, F.col("line")))
    ids = (distinct_lines(lines).groupBy("upload_id").agg(header.alias("__line"))
           .withColumn("__missing", missing_columns(split_fields(without_cr(F.col("__line"))))))
    verdicts = (parsed.select("upload_id", "reason", "detail").dropDuplicates(["upload_id"])
                .withColumn("__parsed", F.lit(True)))
    joined = ids.join(verdicts, "upload_id", "left")
    no_header, lacking = F.col("__line").isNull(), F.size("__missing") > 0
    reason = (F.when(no_header | lacking, F.lit(REASON_MISSING_COLUMN))
              .when(F.col("__parsed").isNull(), F.lit(REASON_NO_DATA))
              .otherwise(F.col("reason")))
    detail = (F.when(no_header, F.lit("no header line"))
              .when(lacking, missing_detail(F.col("__missing")))
              .when(F.col("__parsed").isNull(), F.lit("the file has no data lines"))
              .otherwise(F.col("detail")))
    return joined.select("upload_id", reason.alias("reason"), detail.alias("detail")).where("reason is not null")


def reconciliation(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Declared versus received data lines per upload, and how often the header arrived.

    An upload is missing when none of its lines arrived, not even a header.
    """
    stats = lines.groupBy("upload_id").agg(
        F.count_distinct(F.when((F.col("line_no") >= 1) & (without_cr(F.col("line")) != F.lit("")),
                                F.col("line_no"))).alias("received_rows"),
        F.count_if(F.col("line_no") == 0).alias("deliveries"),
        F.lit(True).alias("__arrived"))
    m = manifest.select("upload_id", "declared_rows", F.lit(True).alias("__listed"))
    joined = m.join(stats, "upload_id", "full")
    received = F.coalesce(F.col("received_rows"), F.lit(0)).cast("long")
    status = (F.when(F.col("__listed").isNull(), F.lit("unlisted"))
              .when(F.col("__arrived").isNull(), F.lit("missing"))
              .when(received < F.col("declared_rows"), F.lit("short"))
              .when(received > F.col("declared_rows"), F.lit("over"))
              .otherwise(F.lit("complete")))
    return joined.select("upload_id", "declared_rows", received.alias("received_rows"),
                         F.coalesce(F.col("deliveries"), F.lit(0)).cast("long").alias("deliveries"),
                         status.alias("status"))


def schema_drift(lines: DataFrame) -> DataFrame:
    """How each file's header departs from the standard thirteen-column layout."""
    standard = F.array(*[F.lit(c) for c in REQUIRED])
    h = _headers(distinct_lines(lines))
    present_std = F.filter(F.col("header"), lambda x: F.array_contains(standard, x))
    in_order = F.filter(standard, lambda x: F.array_contains(F.col("header"), x))
    return h.select(
        F.col("__hid").alias("upload_id"),
        F.filter(standard, lambda x: ~F.array_contains(F.col("header"), x)).alias("missing_columns"),
        F.filter(F.col("header"), lambda x: ~F.array_contains(standard, x)).alias("extra_columns"),
        (F.array_distinct(present_std) != in_order).alias("reordered"),
        "crlf")
