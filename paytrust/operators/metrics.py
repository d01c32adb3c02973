"""Throughput and suspect metrics over verified payments.

Time buckets are computed from epoch microseconds, so they are UTC whatever
the session time zone.  Windows ending at a given time (``as_of``) are
evaluated as equi-joins on the bucket: each ``as_of`` row is expanded to its
buckets and joined to pre-aggregated counts, instead of a range join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytrust.functions import columns as C

SERIES_SECONDS = 21
WINDOW_MINUTES = 6
TOP_K = 20

ROLE_SENDER = "sender"
ROLE_RECEIVER = "receiver"


def per_second_counts(verdicts: DataFrame, time_col: str = "created_time") -> DataFrame:
    """``(bucket, total, verified)`` for every second holding a payment."""
    return verdicts.groupBy(C.epoch_second(F.col(time_col)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("verified")).alias("verified"),
    )


def second_buckets(as_of: DataFrame, seconds: int = SERIES_SECONDS) -> DataFrame:
    """Each ``as_of`` row expanded to the ``seconds`` buckets ending at its second.

    Adds ``bucket`` and ``rank`` (1 is the oldest bucket).
    """
    last = C.epoch_second(F.col("as_of"))
    first = last - F.expr(f"INTERVAL {seconds - 1} SECONDS")
    return as_of.select(
        "*", F.posexplode(F.sequence(first, last, F.expr("INTERVAL 1 SECOND"))).alias("_pos", "bucket")
    ).withColumn("rank", (F.col("_pos") + 1).cast("int")).drop("_pos")


def throughput_series(counts: DataFrame, as_of: DataFrame, seconds: int = SERIES_SECONDS) -> DataFrame:
    """The throughput chart: ``seconds`` points per ``as_of`` row, zeros for
    empty seconds.

    ``counts`` is ``per_second_counts``.  Created times have whole seconds,
    so every payment of the last bucket is at or before ``as_of`` and the
    per-second counts are exact for it.
    """
    buckets = second_buckets(as_of, seconds)
    return buckets.join(counts, "bucket", "left").select(
        *[c for c in buckets.columns if c not in ("bucket", "rank", "as_of")],
        "rank",
        "bucket",
        C.epoch_millis(F.col("bucket")).alias("epoch_ms"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("verified", F.lit(0)).cast("bigint").alias("verified"),
    )


def party_rows(payments: DataFrame) -> DataFrame:
    """One row per payment and role: the payer as 'sender', the payee as
    'receiver'.  A self-payment gives one row in each role."""
    return payments.select(
        "*",
        F.inline(F.array(
            F.struct(F.lit(ROLE_SENDER).alias("role"), F.col("from_id").alias("user_id")),
            F.struct(F.lit(ROLE_RECEIVER).alias("role"), F.col("to_id").alias("user_id")),
        )),
    )


def per_minute_party_counts(unverified: DataFrame) -> DataFrame:
    """``(minute, role, user_id, n)`` for unverified payments."""
    return party_rows(unverified.select("created_time", "from_id", "to_id")).groupBy(
        C.epoch_minute(F.col("created_time")).alias("minute"), "role", "user_id"
    ).agg(F.count(F.lit(1)).alias("n"))


def minute_buckets(as_of: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Each ``as_of`` row expanded to its ``minutes`` minute buckets, the
    minute of ``as_of`` last."""
    last = C.epoch_minute(F.col("as_of"))
    first = last - F.expr(f"INTERVAL {minutes - 1} MINUTES")
    return as_of.select("*", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MINUTE"))).alias("minute"))


def _created_in(payments: DataFrame, bucket: Column, buckets: DataFrame) -> DataFrame:
    wanted = buckets.toDF("_wanted").distinct()
    return payments.join(wanted, bucket == F.col("_wanted"), "left_semi")


def within_seconds(payments: DataFrame, as_of: DataFrame, seconds: int = SERIES_SECONDS) -> DataFrame:
    """The payments that ``throughput_series`` counts for some ``as_of`` row."""
    buckets = second_buckets(as_of, seconds).select("bucket")
    return _created_in(payments, C.epoch_second(F.col("created_time")), buckets)


def within_minutes(payments: DataFrame, as_of: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """The payments in the minute buckets of some ``as_of`` row."""
    buckets = minute_buckets(as_of, minutes).select("minute")
    return _created_in(payments, C.epoch_minute(F.col("created_time")), buckets)


def party_counts_until(unverified: DataFrame, as_of: DataFrame, keys: Sequence[str],
                       minutes: int = WINDOW_MINUTES) -> DataFrame:
    """``(*keys, role, user_id, n)``: unverified payments per party created
    from the minute of ``as_of`` minus ``minutes - 1`` up to ``as_of``.

    Payments are first counted per second, role and user, so each window
    joins compact rows on its minute buckets; the end of the window is then
    a filter on the second.
    """
    per_second = party_rows(unverified.select("created_time", "from_id", "to_id")).groupBy(
        C.epoch_minute(F.col("created_time")).alias("minute"),
        C.epoch_second(F.col("created_time")).alias("second"),
        "role", "user_id",
    ).agg(F.count(F.lit(1)).alias("n"))
    windows = minute_buckets(as_of.select(*keys, "as_of"), minutes)
    return (
        windows.join(per_second, "minute")
        .where(F.col("second") <= F.col("as_of"))
        .groupBy(*keys, "role", "user_id")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def top_parties(counts: DataFrame, keys: Sequence[str], k: int = TOP_K) -> DataFrame:
    """The ``k`` users with the highest ``n`` per ``keys``, ties to the lower
    id; rank 1 is the highest.  Planned as a window group limit, so each
    partition keeps only its own top ``k`` before the shuffle."""
    order = [F.col("n").desc(), F.col("user_id").asc()]
    if not keys:
        # One global list: each partition keeps its own top k, then the k
        # survivors are ranked.
        top = counts.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*keys).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def latest_time(payments: DataFrame, col: str = "created_time") -> DataFrame:
    """One-row frame ``(as_of)`` holding the latest ``col``."""
    return payments.agg(F.max(col).alias("as_of"))
