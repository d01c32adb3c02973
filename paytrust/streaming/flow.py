"""The live flow: verify payments as records arrive on the topic.

One Structured Streaming query reads the topic (a Kafka topic in
production, or replayed files) and hands each micro-batch to
``LiveFlow.process`` through ``foreachBatch``.  It runs until stopped
(``start``) or until it has read what is there (``run``).  For every batch it

1. drops records whose partition and offset it has handled before, then parses
   and validates the rest (redeliveries, which have new offsets, included);
2. keeps the first delivery of each payment_id in the batch and drops
   payment_ids an earlier batch already verified;
3. verifies the new payments against a fixed friendship graph, written once
   with its degrees before the stream starts;
4. writes, under ``batch_id=<n>`` folders of the flow's root: the verdicts,
   the delivery counts, the ledger rows not yet stored, the routed records
   and the metric partials (per second and per minute of payment time).

Each batch overwrites only its own folders and compares only against
batches before it, so a batch replayed after a failure rewrites the same
rows: restarts neither lose nor double anything.

What later batches must look up, verdicts and deliveries, lies in blocks of
payment ids, and a batch reads only the blocks of its own payments.  As ids
grow over time, its cost depends on its own size, not on the flow's age.

Two tables are small and replaced after each batch: ``offsets``, the ranges of
offsets handled in each topic partition, and ``audit``, how many records of
each minute met which fate.  Each has two folders in turn, so that the last
batch's version stays until the next one is complete.  Readers compact the
folders (metric partials are summed), so results do not depend on how the
records were split into batches.  Verdict state is the verdict table itself,
so redeliveries arriving long after the first are still recognised.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paytrust.functions import columns as C
from paytrust.operators import history as H
from paytrust.operators.graph import degrees
from paytrust.operators import metrics as M
from paytrust.operators import verify as V
from paytrust.sources import payments as P
from paytrust.sources import tables as TB

BATCH_COLUMN = "batch_id"

# How many successive payment ids share a folder of the tables that later batches look up.
BLOCK_IDS = 1_000_000
BLOCK_COLUMN = "block"
LOOKED_UP = {"verdicts", "deliveries"}

VERDICTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("from_id", T.LongType()),
    T.StructField("to_id", T.LongType()),
    T.StructField("hops", T.IntegerType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("created_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
])

DELIVERIES = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("first", T.StructType([
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("feed_offset", T.LongType()),
    ])),
    T.StructField("deliveries", T.LongType()),
])

ROUTED = T.StructType([
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

SECOND_COUNTS = T.StructType([
    T.StructField("bucket", T.TimestampType()),
    T.StructField("total", T.LongType()),
    T.StructField("verified", T.LongType()),
])

MINUTE_COUNTS = T.StructType([
    T.StructField("minute", T.TimestampType()),
    T.StructField("role", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("n", T.LongType()),
])

# What has become of the records that arrived in each minute.
AUDIT = T.StructType([
    T.StructField("minute", T.TimestampType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("n", T.LongType()),
])

# Ranges of offsets handled, first and last included.
OFFSETS = T.StructType([
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()),
    T.StructField("last_offset", T.LongType()),
])

REPLACED = {"audit": AUDIT, "offsets": OFFSETS}

TABLES = {
    "verdicts": VERDICTS,
    "deliveries": DELIVERIES,
    "ledger": TB.LEDGER,
    "routed": ROUTED,
    "per_second": SECOND_COUNTS,
    "per_minute": MINUTE_COUNTS,
    "arrivals_per_second": SECOND_COUNTS,
    "arrivals_per_minute": MINUTE_COUNTS,
}
# Outputs that follow each payment's first delivery.
BY_ARRIVAL = {"audit", "arrivals_per_second", "arrivals_per_minute"}


def _block() -> Column:
    """The block of a payment id."""
    return F.floor(F.col("payment_id") / BLOCK_IDS).cast("bigint")


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of offsets, those that overlap or touch joined into one."""
    in_order = Window.partitionBy("feed_partition").orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int")
    numbered = ranges.withColumn("_gap", gap).withColumn("_range", F.sum("_gap").over(in_order))
    return numbered.groupBy("feed_partition", "_range").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")
    ).drop("_range")


def feed_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records replayed from Parquet files, as a stream.

    ``path`` is a folder or a glob; each new file is read once.
    """
    reader = spark.readStream.schema(TB.LIVE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def feed_kafka(spark: SparkSession, bootstrap_servers: str, topic: str = "transactions",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Topic records read from Kafka, in the topic-record shape the flow expects.

    Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("partition").alias("feed_partition"),
        F.col("offset").alias("feed_offset"),
        F.col("timestamp").alias("ingest_time"),
        F.col("topic"),
        F.lit(None).cast("string").alias("source_file"),
        F.col("value"),
    )


def routed_to_kafka(routed: DataFrame, bootstrap_servers: str) -> None:
    """Publish routed records to the topics 'True' and 'False' (needs the
    Kafka connector)."""
    (
        routed.select("topic", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


class LiveFlow:
    """State and outputs of one live verification flow rooted at ``root``.

    ``edges`` is the fixed graph (symmetric ``src, dst``); ``stored_ledger``
    holds the payment ids already in the ledger.  With ``route_servers`` each
    batch's routed records are also published to the Kafka topics 'True' and
    'False' (at least once: a replayed batch publishes again).

    A flow restarted on the same ``root`` goes on with the graph it began
    with.  ``outputs`` names the tables to write; the verdicts are always
    written, as later batches need them, unless only deliveries are counted.
    """

    EVERYTHING = (*TABLES, "audit")

    def __init__(self, spark: SparkSession, root: str, edges: DataFrame, stored_ledger: DataFrame | None = None,
                 route_servers: str | None = None, outputs: Collection[str] = EVERYTHING):
        self.spark = spark
        self.route_servers = route_servers
        self.root = root.rstrip("/")
        self.outputs = set(outputs) | ({"routed"} if route_servers else set())
        if self.outputs & BY_ARRIVAL:
            self.outputs.add("deliveries")
        if self.outputs != {"deliveries"}:
            self.outputs.add("verdicts")
            self.edges = self._fixed("graph", edges.select("src", "dst"))
            self.degrees = self._fixed("degrees", degrees(self.edges))
        self.stored_ids = None if stored_ledger is None else stored_ledger.select("payment_id")

    def _fixed(self, name: str, rows: DataFrame) -> DataFrame:
        """Table ``name`` as an earlier run of this flow wrote it, else ``rows``, written now."""
        if not TB.is_complete(self.spark, self._path(name)):
            rows.write.mode("overwrite").parquet(self._path(name))
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        """All batches of output ``name``."""
        keys = [BLOCK_COLUMN, BATCH_COLUMN] if name in LOOKED_UP else [BATCH_COLUMN]
        schema = T.StructType(TABLES[name].fields + [T.StructField(k, T.LongType()) for k in keys])
        return TB.read_or_empty(self.spark, schema, self._path(name)).drop(BLOCK_COLUMN)

    def _held(self, name: str, blocks: list[int], before: int) -> DataFrame:
        """What batches before ``before`` have written to some blocks of a looked-up table."""
        schema = T.StructType(TABLES[name].fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        folders = ",".join(str(b) for b in [-1, *blocks])
        held = TB.read_or_empty(self.spark, schema, f"{self._path(name)}/{BLOCK_COLUMN}={{{folders}}}", self._path(name))
        return held.where(F.col(BATCH_COLUMN) < before)

    def _write(self, name: str, df: DataFrame, batch_id: int) -> None:
        if name not in self.outputs:
            return
        rows = df.select(*TABLES[name].fieldNames())
        if name in LOOKED_UP:
            # Only the folders of this batch are overwritten.
            keyed = rows.withColumn(BLOCK_COLUMN, _block()).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                BLOCK_COLUMN, BATCH_COLUMN
            ).parquet(self._path(name))
        else:
            rows.write.mode("overwrite").parquet(f"{self._path(name)}/{BATCH_COLUMN}={batch_id}")

    def _version(self, name: str, before: int | None = None) -> tuple[DataFrame, int]:
        """A replaced table as the last batch (before batch ``before``) left it,
        and the number of its folder."""
        schema = T.StructType([*REPLACED[name].fields, T.StructField(BATCH_COLUMN, T.LongType()),
                               T.StructField("slot", T.IntegerType())])
        rows = TB.read_or_empty(self.spark, schema, self._path(name))
        if before is not None:
            rows = rows.where(F.col(BATCH_COLUMN) < before)
        last = rows.agg(F.max(F.struct(BATCH_COLUMN, "slot")).alias("last")).first()["last"]
        slot = last["slot"] if last else 1
        return rows.where(F.col("slot") == slot).select(*REPLACED[name].fieldNames()), slot

    def _replace(self, name: str, rows: DataFrame, slot: int, batch_id: int) -> None:
        """Write a replaced table into the folder that the version in ``slot`` does not use."""
        rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).coalesce(1).write.mode("overwrite").parquet(
            f"{self._path(name)}/slot={1 - slot}"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of topic records."""
        handled, slot = self._version("offsets", batch_id)
        known = handled.withColumnRenamed("feed_partition", "_partition")
        fresh = batch.dropDuplicates(["feed_partition", "feed_offset"]).join(
            known,
            (F.col("feed_partition") == F.col("_partition"))
            & F.col("feed_offset").between(F.col("first_offset"), F.col("last_offset")),
            "left_anti",
        )
        records = P.sorted_records(fresh).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(records, batch_id)
            offset = F.col("feed_offset")
            new = records.select("feed_partition", offset.alias("first_offset"), offset.alias("last_offset"))
            self._replace("offsets", merged_ranges(handled.unionByName(new)), slot, batch_id)
        finally:
            records.unpersist()

    def _in_batch_range(self, df: DataFrame, lo, hi) -> DataFrame:
        """Rows of ``df`` whose payment_id lies in the batch's id range.

        The range filter reaches the Parquet scan, whose row-group
        statistics skip files of other ids (ids grow over time); the
        semi-join that follows keeps the result exact.
        """
        if lo is None:
            return df.where(F.lit(False))
        return df.where(F.col("payment_id").between(lo, hi))

    def _process(self, sorted_records: DataFrame, batch_id: int) -> None:
        records = sorted_records.where("dropped is null").drop("dropped")
        deliveries = records.groupBy("payment_id").agg(
            F.min(F.struct("ingest_time", "feed_partition", "feed_offset")).alias("first"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        self._write("deliveries", deliveries, batch_id)
        if self.outputs == {"deliveries"}:
            return
        ids = records.select("payment_id").distinct()
        lo, hi, blocks = records.agg(F.min("payment_id"), F.max("payment_id"), F.collect_set(_block())).first()
        # Earlier verdicts of this batch's payments only: the batch's ids are
        # the small side of a semi-join, so the blocks are scanned and probed
        # but never shuffled.
        earlier = self._held("verdicts", blocks, batch_id).select(
            "payment_id", "from_id", "to_id", "verified"
        ).join(ids, "payment_id", "left_semi")
        first = H.first_deliveries(records.drop("value"))
        new = first.join(earlier.select("payment_id"), "payment_id", "left_anti")
        verdicts = V.verify_payments(new, self.edges, deg=self.degrees).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write("verdicts", verdicts.select(*VERDICTS.fieldNames()), batch_id)
            ledger = H.ledger_rows(verdicts)
            if self.stored_ids is not None:
                stored = self._in_batch_range(self.stored_ids, lo, hi).join(
                    verdicts.select("payment_id"), "payment_id", "left_semi"
                )
                ledger = ledger.join(stored, "payment_id", "left_anti")
            self._write("ledger", ledger, batch_id)
            known = earlier.select("payment_id", "verified").unionByName(verdicts.select("payment_id", "verified"))
            self._write("routed", records.join(known, "payment_id").select(
                "feed_partition", "feed_offset", C.verdict_topic(F.col("verified")).alias("topic"), "value"
            ), batch_id)
            if self.route_servers:
                routed = self.table("routed").where(F.col(BATCH_COLUMN) == batch_id)
                routed_to_kafka(routed, self.route_servers)
            unverified = verdicts.where(~F.col("verified"))
            self._write("per_second", M.per_second_counts(verdicts), batch_id)
            self._write("per_minute", M.per_minute_party_counts(unverified), batch_id)
            if self.outputs & BY_ARRIVAL:
                known = earlier.unionByName(verdicts.select(*earlier.columns))
                earlier_first = self._held("deliveries", blocks, batch_id)
                moves = self._moves(deliveries, earlier_first, known).persist(StorageLevel.MEMORY_AND_DISK)
                self._count_arrivals(moves, sorted_records, lo, hi, batch_id)
                moves.unpersist()
        finally:
            verdicts.unpersist()

    def _moves(self, deliveries: DataFrame, earlier: DataFrame, known: DataFrame) -> DataFrame:
        """Where payments now count by arrival: ``change`` is 1 at the time of
        the first delivery, and -1 where an earlier batch had counted it if
        this batch brings an earlier delivery."""
        old = earlier.join(deliveries.select("payment_id"), "payment_id", "left_semi").groupBy("payment_id").agg(
            F.min("first").alias("old")
        )
        moved = deliveries.join(old, "payment_id", "left").where("old is null or first < old")
        changes = F.inline(F.array(
            F.struct(F.col("first.ingest_time").alias("arrived"), F.lit(1).alias("change")),
            F.struct(F.col("old.ingest_time").alias("arrived"), F.lit(-1).alias("change")),
        ))
        return moved.select("payment_id", changes).where("arrived is not null").join(known, "payment_id")

    def _count_arrivals(self, moves: DataFrame, records: DataFrame, lo, hi, batch_id: int) -> None:
        """Add the batch to the counts by time of arrival."""
        minute = C.epoch_minute(F.col("arrived")).alias("minute")
        self._write("arrivals_per_second", moves.groupBy(C.epoch_second(F.col("arrived")).alias("bucket")).agg(
            F.sum("change").alias("total"), F.sum(F.col("change") * F.col("verified").cast("int")).alias("verified")
        ), batch_id)
        parties = M.party_rows(moves.where(~F.col("verified")))
        self._write("arrivals_per_minute", parties.groupBy(minute, "role", "user_id").agg(F.sum("change").alias("n")), batch_id)
        if "audit" not in self.outputs:
            return
        outcome = F.when(F.col("verified"), "verified").otherwise("unverified")
        if self.stored_ids is not None:
            stored = self._in_batch_range(self.stored_ids, lo, hi).join(moves.select("payment_id"), "payment_id", "left_semi")
            moves = moves.join(stored.withColumn("_stored", F.lit(True)), "payment_id", "left")
            outcome = F.when(F.col("_stored"), "already stored").otherwise(outcome)
        # Every delivery first counts as repeated; then each payment's first one takes the payment's outcome.
        delivered = records.select(
            C.epoch_minute(F.col("ingest_time")).alias("minute"), F.coalesce("dropped", F.lit("redelivered")).alias("outcome"),
            F.lit(1).alias("n"),
        )
        decided = moves.select(minute, outcome.alias("outcome"), F.col("change").alias("n"))
        taken = moves.select(minute, F.lit("redelivered").alias("outcome"), (-F.col("change")).alias("n"))
        before, slot = self._version("audit", batch_id)
        counts = before.unionByName(delivered).unionByName(decided).unionByName(taken).groupBy("minute", "outcome").agg(
            F.sum("n").alias("n")
        )
        self._replace("audit", counts.where("n != 0"), slot, batch_id)

    def start(self, stream: DataFrame, interval: str | None = None, checkpoint: str | None = None) -> StreamingQuery:
        """Process what the stream has and what arrives later, until the returned query is stopped.

        A batch starts every ``interval`` (such as '10 seconds'), or as soon as
        the one before it is done.
        """
        query = stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", checkpoint or self._path("checkpoint")
        )
        return query.trigger(processingTime=interval or "0 seconds").start()

    def run(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        """Process everything the stream has now, then stop."""
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint or self._path("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    # --- compacted results --------------------------------------------

    def verdicts(self) -> DataFrame:
        return self.table("verdicts").drop(BATCH_COLUMN)

    def deliveries(self) -> DataFrame:
        """First delivery and number of valid deliveries per payment_id."""
        return self.table("deliveries").groupBy("payment_id").agg(
            F.min("first").alias("first"), F.sum("deliveries").cast("bigint").alias("deliveries")
        ).select(
            "payment_id", "first.feed_partition", "first.feed_offset", "first.ingest_time", "deliveries"
        )

    def arrivals(self) -> DataFrame:
        """The verdicts with the ``ingest_time`` of each payment's first
        delivery, even where a later batch brought it."""
        first = self.deliveries().select("payment_id", "ingest_time")
        return self.verdicts().drop("ingest_time").join(first, "payment_id")

    def ledger(self) -> DataFrame:
        return self.table("ledger").drop(BATCH_COLUMN)

    def routed(self) -> DataFrame:
        return self.table("routed").drop(BATCH_COLUMN)

    def audit(self) -> DataFrame:
        """Records per minute of arrival and outcome, as of the last batch."""
        return self._version("audit")[0]

    def second_counts(self, name: str = "per_second") -> DataFrame:
        """Payments per second of payment time, or of arrival (``arrivals_per_second``)."""
        return self.table(name).groupBy("bucket").agg(
            F.sum("total").cast("bigint").alias("total"), F.sum("verified").cast("bigint").alias("verified")
        )

    def minute_counts(self, name: str = "per_minute") -> DataFrame:
        """Unverified payments per party and minute of payment time, or of arrival (``arrivals_per_minute``)."""
        return self.table(name).groupBy("minute", "role", "user_id").agg(F.sum("n").cast("bigint").alias("n"))
