"""Mix sources to target weights by cutting a hash-random order at exact budgets.

Every document gets a random but fixed key.  Rows are range-sorted by source
and key, so a source of any size spreads over many tasks.  Sums per task give
each task its starting position in the source; a document's words are taken as
far as they lie below the source's budget, and again in a second epoch if the
budget is larger than the source.  Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from paytrust.llm.texts import numbered, taken as taken_rows
from paytrust.session import materialize

#: Weights by the sources' order, repeating.
WEIGHTS = (3, 1, 2)


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, epochs: int = 2) -> DataFrame:
    """Each source's target: `share` of all words by weight, no source above `epochs` times its size.

    `sizes` has one row per source (source, source_size).  What a capped
    source leaves is shared by the others by weight.  Sorted by the ratio of
    cap to weight, the capped sources come first; the level at which the rest
    settle follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("most", F.lit(epochs) * F.col("source_size"))
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "spent": F.coalesce(F.sum("most").over(before), F.lit(0)),
        "waiting": F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        "total": F.lit(share) * F.sum("source_size").over(everything),
    })
    level = (F.col("total") - F.col("spent")) / F.col("waiting")
    rows = rows.withColumn("level", F.when(level * F.col("weight") <= F.col("most"), level))
    # The first source that is not capped sets the level for all after it.
    rows = rows.withColumn("level", F.first("level", ignorenulls=True).over(by_ratio.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    target = F.least(F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("most").cast("double")))
    return rows.select("source", "source_size", target.alias("target"))


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, epochs: int = 2, carried: tuple[str, ...] = ()) -> DataFrame:
    """Words to take of every document (column `taken`), repeats counted.

    Reads doc_id, text and source, returns the columns named in `carried` as
    they are, and ignores others.  One row per input row; a null text has no words, a null source is a source of its own.
    The order depends on ids and texts only, so reruns agree; rows equal in
    both are interchangeable.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = documents.select(*carried, "doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("key"))
    dealt = sized.repartitionByRange(F.col("source"), "key", "doc_id", "size")
    dealt = materialize(dealt.withColumn("part", F.spark_partition_id()))

    sums = dealt.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sizes = targets(sums.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, share, epochs)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("begin"))
    # One row per source and task that holds some of it.
    budgets = sums.withColumnRenamed("source", "name").join(sizes, F.col("name").eqNullSafe(F.col("source"))).drop("name")
    budgets = budgets.select(F.col("source").alias("b_source"), F.col("part").alias("b_part"), "begin", "source_size", "target")

    within = Window.partitionBy("part", "source").orderBy("key", "doc_id", "size", *carried).rowsBetween(Window.unboundedPreceding, -1)
    rows = dealt.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(budgets, (rows.part == budgets.b_part) & rows.source.eqNullSafe(budgets.b_source))
    budget = F.round("target").cast("long")
    position = F.col("begin") + F.col("before")
    taken = [
        F.greatest(F.lit(0), F.least(F.col("size"), budget - F.lit(e) * F.col("source_size") - position)) for e in range(epochs)
    ]
    return rows.select(*carried, "doc_id", "source", "size", "source_size", "target", sum(taken[1:], taken[0]).cast("long").alias("taken"))


def apply(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, epochs: int = 2) -> DataFrame:
    """The documents of the mix, with their columns: each as often as `mix` takes it in full or by at least half.

    Documents are whole here, so the one on which a source's budget ends is
    rounded.  A document without words is dropped.
    """
    rows = numbered(documents)
    words = mix(rows.select("row", "given.doc_id", "given.text", "given.source"), weights, share, epochs, ("row",)).where("taken > 0")
    return taken_rows(rows, words.select("row", F.round(F.col("taken") / F.col("size")).alias("times")), epochs)
