"""Deduplicating payments and flagging repeat payments between two users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytrust.sources.tables import LEDGER_COLUMNS


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row of each key by ``order``.

    ``row_number() == 1`` is planned as a window group limit, which keeps
    one row per key inside each map partition before the shuffle, so
    repeated keys are thinned before they move.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def kept_payments(parsed_history: DataFrame) -> DataFrame:
    """One payment per payment_id: the earliest created_time, then the least
    (source_file, line_no)."""
    return first_per_key(parsed_history, ["payment_id"], ["created_time", "source_file", "line_no"])


def first_deliveries(parsed_live: DataFrame) -> DataFrame:
    """One live payment per payment_id: its first delivery by
    (ingest_time, feed_partition, feed_offset)."""
    return first_per_key(parsed_live, ["payment_id"], ["ingest_time", "feed_partition", "feed_offset"])


def _pair(df: DataFrame) -> list[Column]:
    return [
        F.least("from_id", "to_id").alias("_lo"),
        F.greatest("from_id", "to_id").alias("_hi"),
    ]


def flag_repeats(payments: DataFrame, order: Sequence[str] = ("created_time", "payment_id")) -> DataFrame:
    """Add ``verified``: an earlier payment (by ``order``) joins the same
    unordered pair of users.

    The earliest payment of each pair is found by an aggregate that combines
    partially before the shuffle, then joined back, so a pair that holds a
    large share of all payments is never sorted on one task; adaptive
    execution broadcasts the per-pair table or splits skewed partitions.
    """
    keyed = payments.select("*", *_pair(payments))
    firsts = keyed.groupBy("_lo", "_hi").agg(
        F.min(F.struct(*order)).alias("_first")
    )
    return (
        keyed.join(firsts, ["_lo", "_hi"])
        .withColumn("verified", F.struct(*order) > F.col("_first"))
        .drop("_lo", "_hi", "_first")
    )


def flag_history(kept: DataFrame) -> DataFrame:
    """Kept history payments with the repeat flag."""
    return flag_repeats(kept.select("payment_id", "from_id", "to_id", "created_time")).select(
        "payment_id", "from_id", "to_id", "created_time", "verified"
    )


def flag_against_store(kept: DataFrame, stored_edges: DataFrame,
                       order: Sequence[str] = ("created_time", "payment_id")) -> DataFrame:
    """Add ``repeat``, an earlier kept payment (by ``order``) joins the two
    users, and ``verified``, it does or the stored graph already links them."""
    known = stored_edges.select(
        F.col("src").alias("from_id"), F.col("dst").alias("to_id"), F.lit(True).alias("_stored")
    )
    return (
        flag_repeats(kept, order)
        .withColumn("repeat", F.col("verified"))
        .join(known, ["from_id", "to_id"], "left")
        .withColumn("verified", F.col("verified") | F.coalesce(F.col("_stored"), F.lit(False)))
        .drop("_stored")
    )


def ledger_rows(payments: DataFrame) -> DataFrame:
    """The ledger's columns, in the ledger's order."""
    return payments.select(*LEDGER_COLUMNS)
