"""The payment store: users, friendships and ledger as append-only Parquet tables.

Each table is the union of an optional read-only seed (the tables an earlier
load left behind) and the Parquet files appended under the store's own
folder.  Appends never rewrite existing files; "insert ignore" semantics
come from anti-joining new rows against the table's keys before writing, so
a rerun appends nothing.  The ledger's appended part is partitioned by the
UTC day of ``created_time``.

Friendships may carry the day ``since`` when they have existed; others have
always existed.  Rows that a load of daily files appends also carry the
``source_file`` that brought them.  A file counts as loaded once it stands in the table ``files``,
which is written last; what each file added is counted from the rows
themselves, so a load that was stopped halfway is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrust.functions import columns as C
from paytrust.operators.graph import always_since
from paytrust.sources import tables as TB


FILES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("lines_read", T.LongType()),
    T.StructField("valid_rows", T.LongType()),
])

LOADS = T.StructType([
    T.StructField(c, T.LongType()) for c in ("lines_read", "valid_rows", "ledger_rows", "verified_rows")
])


def _with_origin(rows: DataFrame, *columns) -> DataFrame:
    """``columns`` of ``rows``, and the file that brought them or their first day if that is known."""
    return rows.select(*columns, *[c for c in rows.columns if c in ("source_file", "since")])


class PaymentStore:
    """Users, friendships and ledger tables rooted at ``root``.

    ``seed_dir`` holds ``user_store``, ``friend_store`` and ``ledger_store``
    tables to start from; without it the store starts empty.
    """

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _seed(self, name: str) -> DataFrame | None:
        if self.seed_dir is None:
            return None
        return TB.read_table(self.spark, self.seed_dir, name)

    def _with_seed(self, appended: DataFrame, seed_name: str) -> DataFrame:
        seed = self._seed(seed_name)
        return appended if seed is None else seed.unionByName(appended)

    # --- reads ---------------------------------------------------------

    def users(self) -> DataFrame:
        appended = TB.read_or_empty(self.spark, TB.USER_STORE, self._path("users"))
        return self._with_seed(appended, "user_store")

    def friends(self) -> DataFrame:
        appended = TB.read_or_empty(self.spark, TB.FRIEND_STORE, self._path("friends"))
        return self._with_seed(appended, "friend_store")

    def dated_friends(self) -> DataFrame:
        """Both directions of every friendship, ``(src, dst, since)``; ``since``
        is the first day of the calendar where a friendship has always existed."""
        schema = T.StructType([*TB.FRIEND_STORE.fields, T.StructField("since", T.DateType())])
        appended = TB.read_or_empty(self.spark, schema, self._path("friends"))
        seed = self._seed("friend_store")
        rows = appended if seed is None else seed.unionByName(appended, allowMissingColumns=True)
        return always_since(rows.select(F.col("id1").alias("from_id"), F.col("id2").alias("to_id"), "since"))

    def ledger(self) -> DataFrame:
        schema = T.StructType(TB.LEDGER.fields + [T.StructField("day", T.DateType())])
        appended = TB.read_or_empty(self.spark, schema, self._path("ledger")).select(*TB.LEDGER_COLUMNS)
        return self._with_seed(appended, "ledger_store")

    def loads(self) -> DataFrame:
        """Counts of the history loads."""
        return TB.read_or_empty(self.spark, LOADS, self._path("loads"))

    def files(self) -> DataFrame:
        """The daily files loaded so far, with their numbers of lines and valid payments."""
        return TB.read_or_empty(self.spark, FILES, self._path("files"))

    def file_log(self) -> DataFrame:
        """What each loaded file holds and what it added to the store."""
        by_file = T.StructField("source_file", T.StringType())
        log = self.files()
        added = {"ledger": TB.LEDGER, "users": TB.USER_STORE, "friends": TB.FRIEND_STORE}
        counts = {
            "ledger": {"new_payments": F.count(F.lit(1)), "new_verified": F.count_if("verified")},
            "users": {"new_users": F.count(F.lit(1))},
            "friends": {"new_friendships": F.count(F.lit(1))},
        }
        for table, schema in added.items():
            rows = TB.read_or_empty(self.spark, T.StructType([*schema.fields, by_file]), self._path(table))
            found = rows.where("source_file is not null").groupBy("source_file")
            log = log.join(found.agg(*[c.alias(n) for n, c in counts[table].items()]), "source_file", "left")
        return log.na.fill(0)

    # --- appends -------------------------------------------------------

    def append_users(self, rows: DataFrame) -> None:
        """Append ``(user_id, name)`` rows as stored users."""
        _with_origin(rows, "user_id", F.col("name").alias("full_name")).write.mode("append").parquet(self._path("users"))

    def append_friends(self, edges: DataFrame) -> None:
        """Append ``(src, dst)`` edge rows as stored friendships."""
        _with_origin(edges, F.col("src").alias("id1"), F.col("dst").alias("id2")).write.mode("append").parquet(
            self._path("friends")
        )

    def append_load(self, counts: DataFrame) -> None:
        """Append the counts of one load, unless a load with the same ones is logged already."""
        fresh = counts.join(self.loads(), counts.columns, "left_anti")
        fresh.write.mode("append").parquet(self._path("loads"))

    def append_files(self, rows: DataFrame) -> None:
        """Log daily files as loaded."""
        rows.select(*FILES.fieldNames()).write.mode("append").parquet(self._path("files"))

    def lacking(self, rows: DataFrame) -> DataFrame:
        """The payments of ``rows`` whose payment_id the ledger does not hold yet."""
        return rows.join(self.ledger().select("payment_id"), "payment_id", "left_anti")

    def append_ledger(self, fresh: DataFrame) -> None:
        """Append ledger rows; leave out those it holds with ``lacking`` first.

        Rows are range-partitioned on created_time before the write, so each
        task writes a contiguous stretch of time (a few day folders) instead
        of every task writing a file into every day, and a busy day is split
        over several tasks.
        """
        (
            _with_origin(fresh, *TB.LEDGER_COLUMNS).repartitionByRange("created_time")
            .withColumn("day", C.epoch_day(F.col("created_time")))
            .write.mode("append").partitionBy("day").parquet(self._path("ledger"))
        )
