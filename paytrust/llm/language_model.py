"""Score texts by a bigram model with deleted interpolation.

A token's probability mixes its share after the token before it, its share in
the corpus, and a uniform share.  How much each counts depends on how often
the token before was seen; these weights are learned by expectation-
maximisation on counts from which the token itself is taken out.

The counts are too large for one machine.  Texts are therefore kept in blocks.
Each block lists its distinct n-grams by hash range; each range is summed in a
task of its own, which answers every block with the corpus counts of exactly
the n-grams that it asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from paytrust.llm.texts import LOWER_CODES, STEP, Texts, mix, pieces
from paytrust.session import new_workspace

BLOCK_BYTES = 2 << 20
#: Text bytes for each range of hashes; a range is summed in memory.
RANGE_BYTES = 8 << 20
END = np.uint64(0x5851F42D4C957F2D)
BUCKETS = 32
#: Probabilities are gathered by steps of a quarter of a power of two, 160 of them; the last stands for zero.
STEPS = 160
ONE = np.uint64(1)


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte by byte."""
    return zstandard.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    """What `packed` compressed."""
    flat = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(8, -1).T).view(kind).ravel()


@dataclass
class Grams:
    """Tokens of a block in order, and its distinct n-grams: words have odd hashes, pairs even ones."""

    first: np.ndarray  # each text's first token, one entry more than texts
    distinct: np.ndarray
    counts: np.ndarray  # in the texts learned from
    word: np.ndarray  # each token's place in `distinct`
    before: np.ndarray
    pair: np.ndarray


def grams(texts: Texts, learned: np.ndarray) -> Grams:
    """Count a block's words and pairs; every text ends with a token of its own."""
    starts, ends, first = texts.words()
    tokens = np.insert(texts.hashes(starts, ends, LOWER_CODES), first[1:], END)
    first = first + np.arange(len(first))
    before = np.append(END, tokens[:-1])
    both = np.concatenate([tokens | ONE, mix(before * np.uint64(STEP) + tokens) & ~ONE, [END | ONE]])
    distinct, place = np.unique(both, return_inverse=True)
    n = len(tokens)
    weight = np.repeat(learned, np.diff(first))
    counts = np.bincount(place[: 2 * n], np.tile(weight, 2), len(distinct)).astype(np.int64)
    return Grams(first, distinct, counts, place[:n], np.append(place[-1], place[: n - 1]), place[n : 2 * n])


@dataclass
class Model:
    """Totals over the texts learned from, and the mixture weights by how often the token before was seen."""

    tokens: int
    words: int
    weights: np.ndarray

    def shares(self, g: Grams, counts: np.ndarray, out: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's bucket, share after the token before it, and share in the corpus; `out` takes the token itself out."""
        context = np.maximum(0, counts[g.before] - out)
        bucket = np.minimum(BUCKETS - 1, np.ceil(np.log2(1 + context))).astype(np.int64)
        pair = np.maximum(0, counts[g.pair] - out) / np.maximum(1, context)
        return bucket, pair, np.maximum(0, counts[g.word] - out) / max(1, self.tokens - out)

    def scores(self, g: Grams, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Log10 probabilities of the texts, by the model and by smoothed word counts."""
        bucket, pair, word = self.shares(g, counts)
        w = self.weights[bucket]
        p = w[:, 0] * pair + w[:, 1] * word + w[:, 2] / (self.words + 1)
        base = np.log10((counts[g.word] + 1) / (self.tokens + self.words + 1))
        return {
            "n_tokens": np.diff(g.first), "n_known": np.add.reduceat(counts[g.word] > 0, g.first[:-1], dtype=np.int64),
            "train_tokens": np.full(len(g.first) - 1, self.tokens),
            "base_score": np.add.reduceat(base, g.first[:-1]), "score": np.add.reduceat(np.log10(p), g.first[:-1]),
        }


def learn(bucket: np.ndarray, pair: np.ndarray, word: np.ndarray, n: np.ndarray, words: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights for each bucket by expectation-maximisation."""
    weights = np.full((BUCKETS, 3), 1 / 3)
    weights[0] = (0, 0.5, 0.5)
    shares = np.stack([pair, word, np.full(len(pair), 1 / (words + 1))], 1)
    for _ in range(rounds):
        part = weights[bucket] * shares
        part *= (n / part.sum(1))[:, None]
        total = np.stack([np.bincount(bucket, part[:, i], BUCKETS) for i in range(3)], 1)
        # One token's worth of evidence for each share keeps unseen words possible.
        total = total + (weights > 0)
        weights = total / total.sum(1, keepdims=True)
    return weights


def over_blocks(make: Callable[[dict, Grams], Iterator[pa.RecordBatch]], count: Callable = grams) -> Callable:
    """Runs `make` on each block's row and what `count` finds in its texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                buf = np.frombuffer(zstandard.decompress(row["texts"]), np.uint8)
                yield from make(row, count(Texts(buf, unpacked(row["offsets"])), np.array(row["learned"], bool)))

    return run


def blocks(documents: DataFrame, learned: F.Column) -> DataFrame:
    """Whole texts in compressed blocks, one row per block."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, texts in pieces(batch, "text", BLOCK_BYTES):
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "doc_id": rows.column("doc_id").to_pylist(), "learned": rows.column("learned").to_pylist(),
                    "offsets": packed(texts.offsets), "texts": zstandard.compress(texts.buf.tobytes(), 3), "n_bytes": len(texts.buf),
                }], pa.schema([("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("learned", pa.list_(pa.bool_())), ("offsets", pa.binary()), ("texts", pa.binary()), ("n_bytes", pa.int64())]))
                block += 1

    rows = documents.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    return rows.mapInArrow(run, "block long, doc_id array<long>, learned array<boolean>, offsets binary, texts binary, n_bytes long")


def answers(rows: DataFrame, bits: int, count: Callable[[Texts, np.ndarray], Grams] = grams) -> DataFrame:
    """For each block and hash range, the corpus counts of the distinct hashes that `count` finds in the block."""

    def ask(row: dict, g: Grams) -> Iterator[pa.RecordBatch]:
        border = np.searchsorted(g.distinct, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        parts = list(zip(np.split(g.distinct, border), np.split(g.counts, border), strict=True))
        keep = [i for i, (d, _) in enumerate(parts) if len(d)]
        yield pa.RecordBatch.from_arrays([
            pa.array(keep, pa.int32()), pa.array([row["block"]] * len(keep), pa.int64()),
            pa.array([packed(np.diff(parts[i][0], prepend=np.uint64(0))) for i in keep], pa.binary()), pa.array([packed(parts[i][1]) for i in keep], pa.binary()),
        ], ["part", "block", "grams", "counts"])

    def add(key: tuple, group: pa.Table) -> pa.Table:
        asked = [np.cumsum(unpacked(x, np.uint64), dtype=np.uint64) for x in group["grams"].to_pylist()]
        distinct, place = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(place, np.concatenate([unpacked(x) for x in group["counts"].to_pylist()]), len(distinct)).astype(np.int64)
        found = np.split(total[place], np.cumsum([len(a) for a in asked])[:-1])
        # What the first block reports also holds the range's totals.
        words = total[(distinct & ONE) == 1]
        sums = [[int(words.sum()), int((words > 0).sum())]] + [[0, 0]] * (len(asked) - 1)
        return pa.table({
            "part": group["part"], "block": group["block"], "found": pa.array([packed(f) for f in found], pa.binary()),
            "tokens": pa.array([s[0] for s in sums], pa.int64()), "words": pa.array([s[1] for s in sums], pa.int64()),
        })

    asked = rows.mapInArrow(over_blocks(ask, count), "part int, block long, grams binary, counts binary")
    return asked.groupBy("part").applyInArrow(add, "part int, block long, found binary, tokens long, words long")


def range_bits(rows: DataFrame) -> int:
    """How many leading bits of a hash name its range, so that ranges keep their size as the corpus grows."""
    return max(4, int(np.ceil(np.log2(1 + (rows.agg(F.sum("n_bytes")).first()[0] or 0) / RANGE_BYTES))))


def with_answers(rows: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """Each block with its answers from all ranges, in order, as column `name`."""
    own = found.groupBy(F.col("block").alias("own_block")).agg(F.sort_array(F.collect_list(F.struct("part", "found"))).alias(name))
    return rows.join(own, rows.block == own.own_block, "left").drop("own_block")


def joined(found: list[dict] | None) -> np.ndarray:
    """A block's answers as one array."""
    return np.concatenate([np.zeros(0, np.int64), *(unpacked(x["found"]) for x in found or [])])


def score(documents: DataFrame, learned: F.Column) -> DataFrame:
    """Score every whole text by a model of the documents for which `learned` holds.

    Words are compared without regard to A-Z or a-z.  One row per input row; a
    null text is empty and has one token, its end.  Other columns than doc_id
    and those in `learned` are ignored.  With nothing to learn from, all
    tokens are equally likely.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "language-model")
    blocks(documents, learned).write.parquet(f"{folder}/blocks")
    rows = spark.read.parquet(f"{folder}/blocks")
    answers(rows, range_bits(rows)).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    totals = counts.agg(F.sum("tokens"), F.sum("words")).first()
    model = Model(totals[0] or 0, totals[1] or 0, np.full((BUCKETS, 3), 1 / 3))

    ready = with_answers(rows, counts, "found")

    def gather(row: dict, g: Grams) -> Iterator[pa.RecordBatch]:
        used = np.repeat(np.array(row["learned"], bool), np.diff(g.first))
        bucket, pair, word = (x[used] for x in model.shares(g, joined(row["found"]), 1))
        with np.errstate(divide="ignore"):
            steps = [np.minimum(STEPS - 1, np.round(-4 * np.log2(x))).astype(np.int64) for x in (pair, word)]
        code, n = np.unique((bucket * STEPS + steps[0]) * STEPS + steps[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(code, pa.int64()), pa.array(n, pa.int64())], ["code", "n"])

    seen = ready.mapInArrow(over_blocks(gather), "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    code = seen["code"].to_numpy()
    pair, word = (np.where(s == STEPS - 1, 0, 2.0 ** (-s / 4)) for s in (code // STEPS % STEPS, code % STEPS))
    model.weights = learn(code // STEPS**2, pair, word, seen["n"].to_numpy(), model.words)

    def scored(row: dict, g: Grams) -> Iterator[pa.RecordBatch]:
        made = {"doc_id": pa.array(row["doc_id"], pa.int64())} | model.scores(g, joined(row["found"]))
        yield pa.RecordBatch.from_pydict({k: pa.array(v) if k != "doc_id" else v for k, v in made.items()})

    return ready.mapInArrow(over_blocks(scored), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
