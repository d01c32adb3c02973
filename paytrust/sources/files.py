"""Raw sources and sinks outside the Parquet tables: JSON-lines files, Kafka
topics and relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


SOURCE_FILE = r"([^/]+/[^/]+)$"


def history_files(spark: SparkSession, pattern: str) -> DataFrame:
    """The files that ``pattern`` names, as ``(source_file, path)``; their contents are not read."""
    found = spark.read.format("binaryFile").load(pattern).select("path")
    return found.select(F.regexp_extract("path", SOURCE_FILE, 1).alias("source_file"), "path")


def read_history_files(spark: SparkSession, pattern: str | list[str], number_lines: bool = True) -> DataFrame:
    """Daily JSON-lines history files as ``(source_file, line_no, value)``.

    ``pattern`` is a path or glob (for example ``.../2016_*/*.json``), or a
    list of them, on any Hadoop file system.  ``source_file`` is the file's
    last folder and name.  Line numbers are exact.  Spark reads a large file
    in splits; the lines of each split are counted, and a line's number is
    its place in its split after all lines of the splits before it.  So no
    line is shuffled, but the files are read twice; with
    ``number_lines=False`` they are read once and ``line_no`` is null.
    """
    lines = spark.read.text(pattern).select(
        F.input_file_name().alias("_path"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    source_file = F.regexp_extract(F.col("_path"), SOURCE_FILE, 1).alias("source_file")
    if not number_lines:
        return lines.select(source_file, F.lit(None).cast("int").alias("line_no"), "value")
    splits = lines.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_lines"), F.min("_pos").alias("_first"))
    before = F.sum("_lines").over(Window.partitionBy("_path").orderBy("_block")) - F.col("_lines")
    splits = splits.select("_path", "_block", source_file, (before + 1 - F.col("_first")).alias("_shift"))
    # There is one row per split, while the lines of a file can be any number.
    numbered = lines.join(F.broadcast(splits), ["_path", "_block"])
    return numbered.select("source_file", (F.col("_pos") + F.col("_shift")).cast("int").alias("line_no"), "value")


def publish_raw(lines: DataFrame, bootstrap_servers: str, topic: str = "transactions") -> None:
    """Write raw lines, unkeyed, to a Kafka topic (needs the Kafka connector)."""
    (
        lines.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int = 1,
                    properties: dict | None = None) -> DataFrame:
    """A relational table read over JDBC, split into ``partitions`` range
    reads on ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=props,
    )


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "append",
                     batch_size: int = 10_000, properties: dict | None = None) -> None:
    """Append (or write) ``df`` to a relational table in batched inserts."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
