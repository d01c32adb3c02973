"""Remove passages that occur more than once, with an FM-index for each shard.

A window is repeated when its words also start somewhere else.  Streaming all
documents past all shards would cost the square of the corpus, so each window
goes to the one shard where its equals are: that of its anchor, the group of
words in it with the smallest hash.  Only anchors that occur twice matter.

A shard's index holds the passages around its anchors as groups of words, one
symbol each.  Backward search over a wavelet tree, one step for each group,
gives the number of places where a window starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from paytrust.llm.language_model import answers, blocks, joined, over_blocks, packed, range_bits, unpacked, with_answers
from paytrust.llm.texts import STEP, Texts, mix
from paytrust.session import new_workspace

#: A window is STEPS groups of GROUP words.
GROUP, STEPS = 7, 5
WINDOW = GROUP * STEPS
ANCHOR = 8
REACH = WINDOW - GROUP
#: Places in a block take so many bits beside the hash when anchors are chosen.
PLACE_BITS = 24
#: A shard's index takes more memory than its counts, so there are four shards for each range of counts.
FINER = 2


class WaveletTree:
    """A sequence of symbols that counts each symbol before any place, one bit array for each bit."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.levels = bits, []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            words = np.packbits(np.append(ones, np.zeros(-len(ones) % 64 + 64, bool)), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
            self.levels.append((words, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def follow(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where a place lies among equal symbols, counted from a start that depends on the symbol only."""
        for level, (words, before, zeros) in enumerate(self.levels):
            word = place >> 6
            below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & below)
            place = np.where(symbol >> (self.bits - 1 - level) & 1, zeros + ones, place - ones)
        return place


class Index:
    """An FM-index for patterns of up to STEPS symbols.  The text ends with a symbol that no pattern has."""

    def __init__(self, text: np.ndarray):
        self.size = int(text.max()) + 1
        # Suffixes are sorted by as many symbols as a pattern has: by two, by four, then by all.
        two = self.rank(text, np.roll(text, -1))
        order = np.argsort(self.rank(self.rank(two, np.roll(two, -2)), np.roll(text, -4)), kind="stable")
        self.tree = WaveletTree(text[order - 1], max(1, int(self.size - 1).bit_length()))
        self.begin = np.append(0, np.cumsum(np.bincount(text, minlength=self.size)))
        symbols = np.arange(self.size)
        self.start = self.tree.follow(symbols, np.zeros(self.size, np.int64))

    @staticmethod
    def rank(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.unique(left * (int(right.max()) + 1) + right, return_inverse=True)[1]

    def count(self, patterns: list[np.ndarray]) -> np.ndarray:
        """How often each pattern occurs; the patterns' first symbols come first, then all second ones, and so on."""
        low, high = self.begin[patterns[-1]], self.begin[patterns[-1] + 1]
        for symbol in patterns[-2::-1]:
            shift = self.begin[symbol] - self.start[symbol]
            low, high = self.tree.follow(symbol, low) + shift, self.tree.follow(symbol, high) + shift
        return high - low


def occurrences(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How often each window of some passages starts in any of them, passage by passage.

    `symbols` holds a group of words for each place; a window's groups lie
    GROUP places apart.  The index therefore reads every passage GROUP times,
    each time from another place.
    """
    first = np.append(0, np.cumsum(sizes))
    place = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
    strand = np.repeat(np.arange(len(sizes)) * GROUP, sizes) + place % GROUP
    order = np.argsort(strand, kind="stable")
    number = np.unique(strand[order], return_inverse=True)[1]
    at = np.empty(len(order), np.int64)
    at[order] = np.arange(len(order)) + number  # a separator follows each strand
    text = np.zeros(len(order) + int(number[-1]) + 1, np.int64)
    text[at] = np.unique(symbols, return_inverse=True)[1] + 1
    start = at[place < np.repeat(sizes, sizes) - REACH]
    return Index(text).count([text[start + i] for i in range(STEPS)])


@dataclass
class Passages:
    """A block's passages: each is the windows that share one anchor."""

    distinct: np.ndarray  # anchors, and in how many passages of the block each is
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # each text's first word, one entry more than texts
    texts: Texts
    groups: np.ndarray  # the group of words that begins at each word
    begin: np.ndarray  # each passage's first window, and its number of windows
    size: np.ndarray
    anchor: np.ndarray  # each passage's anchor as a place in `distinct`


def passages(texts: Texts, _: np.ndarray) -> Passages:
    """Find the anchors and passages of a block."""
    starts, ends, first = texts.words()
    words = np.append(texts.hashes(starts, ends), np.zeros(WINDOW, np.uint64))
    n = len(starts)

    def grams(size: int) -> np.ndarray:
        h = np.zeros(n + WINDOW - size, np.uint64)
        for i in range(size):
            h = h * np.uint64(STEP) + words[i : i + len(h)]
        return mix(h)

    anchors = grams(ANCHOR)
    low = np.uint64(PLACE_BITS if n < 1 << PLACE_BITS else int(n).bit_length())
    least = (anchors >> low << low) | np.arange(len(anchors), dtype=np.uint64)
    span, wanted = 1, WINDOW - ANCHOR + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    whole = np.flatnonzero(np.arange(n) + WINDOW <= np.repeat(first[1:], np.diff(first)))
    place = (least[whole] & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.append(True, (np.diff(place) != 0) | (np.diff(whole) != 1))[: len(whole)])
    distinct, anchor, counts = np.unique(anchors[place[new]], return_inverse=True, return_counts=True)
    size = np.diff(np.append(new, len(whole)))
    return Passages(distinct, counts, starts, ends, first, texts, grams(GROUP) >> np.uint64(24), whole[new], size, anchor)


def spread(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of runs that begin at `begin`."""
    at = np.append(0, np.cumsum(size))
    return np.arange(at[-1]) + np.repeat(begin - at[:-1], size)


def shared(p: Passages, counts: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The passages whose anchors occur twice in the corpus, copies within the block once, by range.

    Returns those passages in the order in which they are sent, their ranges,
    and for every passage with such an anchor its number and the number of the one sent for it.
    """
    held = np.flatnonzero(counts[p.anchor] > 1)
    if not len(held):
        return held, held, held, held
    size = p.size[held] + REACH
    content = mix(p.groups[spread(p.begin[held], size)] + mix((spread(0 * size, size)).astype(np.uint64)))
    content = np.add.reduceat(content, np.append(0, np.cumsum(size))[:-1]) + mix(size.astype(np.uint64))
    _, one, same = np.unique(mix(content ^ p.distinct[p.anchor[held]]), return_index=True, return_inverse=True)
    part = (p.distinct[p.anchor[held[one]]] >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return held[one[order]], part[order], held, place[same]


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every text without the words of repeated windows, the rest joined by single spaces.

    A window is 35 consecutive words of one document, and repeated when the
    same words start anywhere else, in the same document too.  All copies go.
    Returns doc_id, n_words, n_removed and text; one row per input row, a null
    text being empty.  Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "repeats")
    blocks(documents, F.lit(True)).write.parquet(f"{folder}/blocks")
    rows = spark.read.parquet(f"{folder}/blocks")
    bits = range_bits(rows)
    answers(rows, bits, passages).select("part", "block", "found").write.parquet(f"{folder}/anchors")
    known = with_answers(rows, spark.read.parquet(f"{folder}/anchors"), "anchors")

    def send(row: dict, p: Passages) -> Iterator[pa.RecordBatch]:
        sent, part, _, _ = shared(p, joined(row["anchors"]), bits + FINER)
        parts, at = np.unique(part, return_index=True)
        each = [x for x in np.split(sent, at[1:]) if len(x)]
        yield pa.RecordBatch.from_arrays([
            pa.array(parts, pa.int32()), pa.array([row["block"]] * len(each), pa.int64()),
            pa.array([packed(p.groups[spread(p.begin[x], p.size[x] + REACH)]) for x in each], pa.binary()),
            pa.array([packed(p.size[x] + REACH) for x in each], pa.binary()),
        ], ["part", "block", "symbols", "sizes"])

    def search(group: pa.Table) -> pa.Table:
        sizes = [unpacked(x) for x in group["sizes"].to_pylist()]
        symbols = np.concatenate([unpacked(x) for x in group["symbols"].to_pylist()])
        again = (occurrences(symbols, np.concatenate(sizes)) > 1).astype(np.int64)
        found = np.split(again, np.cumsum([(s - REACH).sum() for s in sizes])[:-1])
        return pa.table({"part": group["part"], "block": group["block"], "found": pa.array([packed(f) for f in found], pa.binary())})

    sent = known.mapInArrow(over_blocks(send, passages), "part int, block long, symbols binary, sizes binary")
    sent.groupBy("part").applyInArrow(search, "part int, block long, found binary").write.parquet(f"{folder}/windows")
    known = with_answers(known, spark.read.parquet(f"{folder}/windows"), "windows")

    def clean(row: dict, p: Passages) -> Iterator[pa.RecordBatch]:
        sent, _, held, by = shared(p, joined(row["anchors"]), bits + FINER)
        first = np.append(0, np.cumsum(p.size[sent]))
        again = joined(row["windows"]).astype(bool)
        # Copies within the block were sent once, so the index counts them as one.
        copies = np.repeat(np.bincount(by, minlength=len(sent))[by] > 1, p.size[held])
        window = spread(p.begin[held], p.size[held])[again[spread(first[by], p.size[held])] | copies]
        depth = np.bincount(window, minlength=len(p.starts) + WINDOW) - np.append(np.zeros(WINDOW, np.int64), np.bincount(window, minlength=len(p.starts)))[: len(p.starts) + WINDOW]
        gone = np.cumsum(depth)[: len(p.starts)] > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(row["doc_id"], pa.int64()), pa.array(np.diff(p.first)), pa.array(np.diff(np.append(0, np.cumsum(gone))[p.first])), rest(p, ~gone)],
            ["doc_id", "n_words", "n_removed", "text"],
        )

    return known.mapInArrow(over_blocks(clean, passages), "doc_id long, n_words long, n_removed long, text string")


def rest(p: Passages, stay: np.ndarray) -> pa.Array:
    """The texts of the words that stay, joined by single spaces."""
    kept = np.flatnonzero(stay)
    start, end = p.starts[kept], p.ends[kept]
    text = np.repeat(np.arange(len(p.texts)), np.diff(p.first))[kept]
    end = end + np.append(text[1:] == text[:-1], False)[: len(end)]  # with the byte after it, unless it is the text's last
    at = spread(start, end - start)
    buf = p.texts.buf[at]
    buf[(buf >= 9) & (buf <= 13)] = 32
    size = np.bincount(text, end - start, len(p.texts)).astype(np.int64)
    offsets = np.append(0, np.cumsum(size)).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(buf)])
