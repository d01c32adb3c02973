"""Explicit schemas and readers for the tables the payment jobs consume.

Every table is read with a declared schema, never an inferred one.  A table
lives in a folder as ``<name>.parquet`` (a file or a directory of part files);
the readers only build lazy scans, so column pruning and filters reach the
Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw history lines: one line of a daily JSON file per row.
PAYMENT_LOG = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# Records of the live topic, as a topic consumer receives them.
LIVE_FEED = T.StructType([
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# The ledger: one row per payment, keyed by payment_id.
LEDGER = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("from_id", T.LongType()),
    T.StructField("from_username", T.StringType()),
    T.StructField("to_id", T.LongType()),
    T.StructField("to_username", T.StringType()),
    T.StructField("created_time", T.TimestampType()),
    T.StructField("message", T.StringType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("verified", T.BooleanType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

# Stored users; full_name holds the username seen when the user was stored.
USER_STORE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
])

# Stored friendships, meant to hold both directions of each pair.
FRIEND_STORE = T.StructType([
    T.StructField("id1", T.LongType()),
    T.StructField("id2", T.LongType()),
])

# Page requests to the statement, connections, statistics and suspect views.
LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("page", T.StringType()),
    T.StructField("user_ref", T.StringType()),
    T.StructField("session_id", T.StringType()),
])

SCHEMAS = {
    "payment_log": PAYMENT_LOG,
    "live_feed": LIVE_FEED,
    "ledger_store": LEDGER,
    "user_store": USER_STORE,
    "friend_store": FRIEND_STORE,
    "lookup_requests": LOOKUP_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def spread(scan: DataFrame) -> DataFrame:
    """A plain table scan, over all cores even if its files are few and small.

    Counting a scan's partitions runs no job.  A large table has enough of
    them and is not shuffled.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan


def payment_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw history lines: ``(source_file, line_no, value)``."""
    return read_table(spark, tables_dir, "payment_log")


def live_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the live topic, with partition, offset and arrival time."""
    return read_table(spark, tables_dir, "live_feed")


def ledger_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger, one row per payment_id."""
    return read_table(spark, tables_dir, "ledger_store")


def user_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored users: ``(user_id, full_name)``, possibly repeated per user."""
    return read_table(spark, tables_dir, "user_store")


def friend_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored friendships ``(id1, id2)``, meant to hold both directions."""
    return read_table(spark, tables_dir, "friend_store")


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged page requests to the user and analyst views."""
    return read_table(spark, tables_dir, "lookup_requests")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a job has finished writing the table at ``path``."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(marker)


def read_or_empty(spark: SparkSession, schema: T.StructType, path: str, base: str | None = None) -> DataFrame:
    """Parquet files under ``path``, or an empty table when nothing has been
    written there yet.  Folder names below ``base`` (default: ``path``) give
    partition columns."""
    reader = spark.read.schema(schema)
    try:
        return (reader.option("basePath", base) if base else reader).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
