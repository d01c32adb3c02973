"""Whole texts as byte arrays: words, lines and hashes for many texts at once.

Arrow hands each task its texts as one buffer with offsets.  The functions
here find words and hash spans on that buffer, half a megabyte at a time, so
no Python object is made per word and memory does not depend on how many rows
a batch has.  A word is a run of bytes other than ASCII white space.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from paytrust.session import materialize, new_workspace

#: How much text is worked on at once; scoring takes about 40 times that in memory.
CHUNK_BYTES = 1 << 19
#: The most bit words, each for 64 rows, that are sent to all tasks; with more, rows are shuffled to meet them.
BIT_WORDS = 1 << 21
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Random but fixed 64-bit codes of the 256 byte values; the second table treats A-Z as a-z.
CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_CODES = CODES.copy()
LOWER_CODES[65:91] = CODES[97:123]
STEP = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of STEP and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((STEP, pow(STEP, -1, 2**64))):
            p = np.full(max(n, CHUNK_BYTES + (1 << 17)), base, np.uint64)
            p[0] = 1
            _powers[i] = np.cumprod(p, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Texts:
    """Some whole texts: UTF-8 bytes, and where each text begins and the last one ends."""

    buf: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of flagged bytes, cut at text borders, and each text's first run."""
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        border = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        first[border] = inside[border]
        border = border[border > 0] - 1
        last[border] = inside[border]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words, and each text's first word (one entry more than texts)."""
        return self.runs(~SPACE[self.buf])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = CODES) -> np.ndarray:
        """A 64-bit hash of each span of bytes."""
        up, down = powers(len(self.buf) + 1)
        total = np.zeros(len(self.buf) + 1, np.uint64)
        np.cumsum(codes[self.buf] * up[:-1], out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts])


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all runs of `size` words that lie within one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h *= np.uint64(STEP)
        h += hashes[i : i + n]
    inside = np.ones(n, bool)
    for i in range(1, size):
        border = first[1:-1] - i
        inside[border[(border >= 0) & (border < n)]] = False
    starts = np.flatnonzero(inside)
    return starts, mix(h[starts])


def owners(first: np.ndarray) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def pieces(batch: pa.RecordBatch, text: str, most: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into slices of about `most` text bytes; a null text counts as empty."""
    column = pc.fill_null(batch.column(text), "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1)
        yield batch.slice(lo, hi - lo), Texts(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def numbered(df: DataFrame) -> DataFrame:
    """Each row as a struct `given`, with a number of its own, `row`.

    Ids can be null or repeat.  The rows are written out once, so that every
    later read finds the same numbers.
    """
    folder = new_workspace(df.sparkSession, "numbered")
    df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("given")).write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def taken(rows: DataFrame, counts: DataFrame, most: int = 1) -> DataFrame:
    """The rows that `numbered` made, each as often as `counts` (row, times) says, with their own columns only.

    No row is taken more than `most` times, and none that `counts` lacks.  The
    counts travel as one bit per row and time, so the texts stay where they are.
    """
    bits = [F.expr(f"bit_or(if(times >= {t}, shiftleft(1L, cast(row & 63 as int)), 0L))").alias(f"bits_{t}") for t in range(1, most + 1)]
    words = materialize(counts.groupBy(F.shiftright("row", 6).alias("word")).agg(*bits))
    words = F.broadcast(words) if words.count() <= BIT_WORDS else words
    times = [F.expr(f"shiftright(bits_{t}, cast(row & 63 as int)) & 1") for t in range(1, most + 1)]
    held = rows.withColumn("word", F.shiftright("row", 6)).join(words, "word").withColumn("times", sum(times[1:], times[0])).where("times > 0")
    return (held.withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))) if most > 1 else held).select("given.*")


@contextmanager
def passing_workspace(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder for data that one step of a job needs; it is removed after that step."""
    made = new_workspace(spark, job)
    try:
        yield made
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(made)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark remove the files of shuffles that nothing refers to any more.

    It does so when the garbage of the Python and Java driver processes is
    collected, which may be long after a large shuffle.
    """
    gc.collect()
    spark._jvm.System.gc()


def map_texts(df: DataFrame, make: Callable[[Texts], dict], schema: str, text: str = "text", most: int = CHUNK_BYTES) -> DataFrame:
    """One output row per row of `df`: its columns other than the text, then those that `make` returns.

    `make` gets some whole texts, about `most` bytes, and returns an array of one value per text
    for each column of `schema` (DDL).
    """
    from pyspark.sql.types import StructType

    kept = [f for f in df.schema.fields if f.name != text]
    fields = StructType.fromDDL(schema).fields

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch, text, most):
                made = make(texts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(f.name) for f in kept] + [m if isinstance(m := made[f.name], pa.Array) else pa.array(m) for f in fields],
                    [f.name for f in kept + fields],
                )

    return df.mapInArrow(run, StructType(kept + fields))


def filter_texts(df: DataFrame, keep: Callable[[Texts], np.ndarray], text: str = "text") -> DataFrame:
    """The rows whose texts `keep` accepts, with all columns unchanged."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch, text):
                yield rows.filter(pa.array(keep(texts)))

    return df.mapInArrow(run, df.schema)
