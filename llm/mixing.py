"""Mix sources to target weights, with a curriculum that shifts the mix over training time.

Every source gets a target number of words. Over training time t from 0 to 1 its share follows
a straight schedule: light sources lead early, heavy ones late. The integral of the schedule is
the number of words asked of the source until t; solved for t, it gives each document copy the
moment its source has to deliver it. Sorting by that moment yields the training order.

Everything is built from Spark's own column functions, joins and windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from llm.numbering import hash_order, running_total
from llm.tables import read
from rowaudit.operators.joins import bounded_rows

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
FEW_SOURCES = 100_000                # targets of no more sources are sent to every task
WEIGHTS = (1, 2, 3)
DRIFT = 0.5                          # by how much the heaviest sources' share rises from the middle to the end


def source_targets(sized: DataFrame) -> DataFrame:
    """(source, no_source) with source_size, weight and target, from rows with a `size`.

    Sources in code point order weigh 1, 2, 3, repeating. Together the targets equal all sizes;
    a target stops at three times its source's size, and the excess is shared by weight among
    the others: with sources ordered by when they reach their limit, the first one that stays
    within it sets the level for all that follow.
    """
    sources = sized.groupBy("no_source", "source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy("no_source", "source"))
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), ((place - 1) % len(WEIGHTS) + 1).cast("int")))
    limit = MOST_REPEATS * F.col("source_size")
    everything = Window.partitionBy()
    before = Window.orderBy("reach", "no_source", "source").rowsBetween(Window.unboundedPreceding, -1)
    left = lambda value: F.sum(value).over(everything) - F.coalesce(F.sum(value).over(before), F.lit(0))
    levels = (weighted.withColumn("reach", limit / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / left(F.col("weight")))
              .withColumn("level", F.max(F.when(F.col("level") <= F.col("reach"), F.col("level"))).over(everything)))
    return levels.select("no_source", "source", "source_size", "weight", F.least(F.col("weight") * F.col("level"), limit.cast("double")).alias("target"))


def mixture(rows: DataFrame) -> DataFrame:
    """Append source_size, weight, target, `moments` and taken to rows with `doc_id`, `source`, `no_source` and `size`.

    `moments` has the training time, from 0 to 1, of each copy that the mix takes: none to three.
    A copy is taken if its middle word lies within its source's target, so a source misses its
    target by half a document at most. The order within a source is a hash of the document, but
    documents that hold over a 32nd of their source go first: the one that ends the mix is small.
    """
    targets = source_targets(rows)
    if bounded_rows(rows.select("no_source", "source").distinct(), FEW_SOURCES):
        targets = F.broadcast(targets)
    spread = hash_order("doc_id", "size")
    early = F.shiftright(spread, 5)
    order = F.when(F.col("size") * 32 > F.col("source_size"), early).otherwise(spread - early + (1 << 57))
    placed = running_total(rows.join(targets, ["no_source", "source"]), ["no_source", "source"], order, ["doc_id", "size"], "size", "start")
    asked = lambda copy: (F.col("start") + copy * F.col("source_size") + F.col("size") / 2) / F.col("target")
    lean = (F.col("weight") - 2) * DRIFT
    moment = lambda part: 2 * part / ((1 - lean) + F.sqrt((1 - lean) * (1 - lean) + 4 * lean * part))
    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), asked), lambda part: part < 1)
    return (placed.withColumn("moments", F.when(F.col("size") > 0, F.transform(copies, moment)).otherwise(F.array().cast("array<double>")))
            .withColumn("taken", F.size("moments") * F.col("size")).drop("start"))


def sized(docs: DataFrame, *keep) -> DataFrame:
    """doc_id, source, no_source and size (words in the text, 0 for null) of each row, and `keep`."""
    return docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.col("source").isNull().alias("no_source"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *keep)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, in the order in which training first meets them."""
    mixed = mixture(sized(read(spark, tables_dir, "documents")))
    return mixed.orderBy(F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", F.get("moments", F.lit(0)).alias("first_moment"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that the mix takes, once per copy, in training order.

    Texts without words are taken by no mix. A null source is a source of its own, after all others;
    rows with a null id and repeated rows are mixed like any other.
    """
    copies = mixture(sized(docs, F.struct("*").alias("row"))).select("row", F.explode("moments").alias("moment"))
    return copies.orderBy("moment", "row.doc_id").select("row.*")
