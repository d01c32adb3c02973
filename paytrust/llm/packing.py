"""Pack documents into training sequences of fixed length in bounded space.

Each task keeps a fixed number of open windows.  A document's last part goes
to the window that it fills best; when it fits nowhere, it is cut so that the
fullest window is completed and leaves.  At the end of the task the windows
still open are merged, which leaves at most one sequence per task with padding.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from paytrust.llm.texts import Texts, pieces
from paytrust.llm.tokens import TOKEN_BYTES, Known, stretches, tokenizer_path

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Windows:
    """Open windows of `size` tokens, and the pieces that lie in them.

    A piece is (document, start, ids, document's tokens).  `done` collects
    (piece, sequence, offset) as soon as a piece's place is certain, which it
    is when it is put, as nothing in a window moves.
    """

    def __init__(self, size: int, most: int, first_id: int):
        self.size, self.most, self.next_id = size, most, first_id
        self.free: list[tuple[int, int]] = []  # (free tokens, sequence), sorted
        self.done: list[tuple] = []

    def new(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def put(self, doc, start: int, ids: np.ndarray, total: int, free: int, sequence: int) -> int:
        """Fill a window's free end with as much of the ids as fits; returns how much that was."""
        n = min(free, len(ids))
        self.done.append((doc, start, n, ids[:n].tobytes(), total, sequence, self.size - free))
        if free > n:
            insort(self.free, (free - n, sequence))
        return n

    def add(self, doc, ids: np.ndarray) -> None:
        """Place all ids of one document."""
        total, start = len(ids), 0
        while total - start >= self.size:
            start += self.put(doc, start, ids[start:], total, self.size, self.new())
        while start < total:
            best = bisect_left(self.free, (total - start, -1))
            if best < len(self.free):
                window = self.free.pop(best)
            elif len(self.free) < self.most:
                window = (self.size, self.new())
            else:
                window = self.free.pop(0)  # the fullest: complete it, and go on with the rest
            start += self.put(doc, start, ids[start:], total, *window)

    def merge(self) -> None:
        """Move what lies in the emptiest open windows into the free ends of the fullest."""
        moving: dict[int, list[tuple]] = {sequence: [] for _, sequence in self.free}
        stay = []
        for piece in self.done:
            moving.get(piece[5], stay).append(piece)
        self.done = stay
        while len(self.free) > 1:
            free, target = self.free.pop(0)
            while free and self.free:
                source_free, source = self.free.pop()
                doc, start, n, ids, total, _, offset = moving[source].pop()
                take = min(n, free)
                # The end of the source's last piece moves, so the rest keeps its place.
                moving[target].append((doc, start + n - take, take, ids[4 * (n - take) :], total, target, self.size - free))
                free -= take
                if n > take:
                    moving[source].append((doc, start, n - take, ids[: 4 * (n - take)], total, source, offset))
                if moving[source]:
                    insort(self.free, (source_free + take, source))
            if free:
                insort(self.free, (free, target))
        self.done += [piece for kept in moving.values() for piece in kept]


class Encoder:
    """Ids of distinct stretches, kept one after another in one array.

    Stretches are joined before they are tokenized, as each call costs more
    than the work in it.  A byte-level token stands for a fixed number of
    bytes, which gives back each stretch's own ids.  The tokenizer's special
    strings have their own ids also where they stand in a text.
    """

    JOINED = 256
    MOST_IDS = 1 << 23

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.width = np.fromiter(map(len, names), np.int64, len(names))  # one letter for each byte
        self.known = Known(self.encode)
        self.ids, self.used = np.zeros(1 << 20, "<u4"), 0

    def encode(self, distinct: list[bytes]) -> np.ndarray:
        """Append the ids of new stretches; returns where each begins and how many it has, in one number."""
        # Only a stretch that begins with a space and ends with a letter or the like keeps its tokens beside others.
        safe = np.fromiter((s[:1] == b" " and (33 <= s[-1] < 127 or s[-1] > 127 and 0xC3 <= s[-2] < 0xE0) for s in distinct), bool, len(distinct))
        order = np.append(np.flatnonzero(safe), np.flatnonzero(~safe))
        joined = [b"".join(distinct[i] for i in order[a : min(a + self.JOINED, safe.sum())]) for a in range(0, safe.sum(), self.JOINED)]
        parts = [s.decode() for s in joined + [distinct[i] for i in order[safe.sum() :]]]
        found = [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        ids = np.concatenate(found)
        ends = np.cumsum(np.fromiter((len(distinct[i]) for i in order), np.int64, len(order)))
        last = np.searchsorted(np.cumsum(self.width[ids]), ends) + 1
        first = np.append(0, last[:-1])
        if self.used + len(ids) > len(self.ids):
            self.ids = np.append(self.ids[: self.used], np.zeros(self.used + len(ids), "<u4"))
        self.ids[self.used : self.used + len(ids)] = ids
        places = np.empty(len(distinct), np.int64)
        places[order] = (first + self.used) << 28 | (last - first)
        self.used += len(ids)
        return places

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by id 0, and each text's first (one entry more than texts)."""
        if self.used > self.MOST_IDS:
            self.known.seen, self.known.values, self.used = {}, self.known.values[:0], 0
        coded, first = stretches(texts, self.special)
        places = self.known(coded.dictionary.to_pylist())[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.int64)
        # The end of a text is one more stretch, of a single id.
        size = np.insert(places & ((1 << 28) - 1), first[1:], 1)
        begin = np.insert(places >> 28, first[1:], -1)
        at = np.append(0, np.cumsum(size))
        source = np.arange(at[-1]) + np.repeat(begin - at[:-1], size)
        ids = self.ids[source]
        ends = at[first[1:] + np.arange(1, len(first))]
        ids[ends - 1] = 0
        return ids, np.append(0, ends)


@cache
def encoder(path: str) -> Encoder:
    """The tokenizer, read once per Python worker."""
    return Encoder(path)


def pack(documents: DataFrame, folder: str | None = None, vocabulary: str = "byte_bpe_50k.json", size: int = 1024, open_windows: int = 64) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most `size` tokens.

    One row per piece: the document's id and number of tokens, the piece's
    start in the document, its ids (little-endian unsigned 32-bit), and its
    sequence and offset there.  Every id of every row lies in exactly one
    piece; a null text counts as empty, and rows with equal or null ids are
    packed one by one.  Other columns than doc_id and text are ignored.
    """
    path = tokenizer_path(vocabulary, folder)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(size, open_windows, TaskContext.get().partitionId() << 33)
        kept: list[tuple] = []
        for batch in batches:
            for rows, texts in pieces(batch, "text", TOKEN_BYTES):
                ids, first = encoder(path)(texts)
                for doc, a, b in zip(rows.column("doc_id").to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                    windows.add(doc, ids[a:b])
                # Pieces of open windows wait, as merging may still move them.
                still = {sequence for _, sequence in windows.free}
                kept = [p for p in windows.done if p[5] in still]
                yield from table([p for p in windows.done if p[5] not in still])
                windows.done = kept
        windows.merge()
        yield from table(windows.done)

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)


def table(placed: list[tuple]) -> Iterator[pa.RecordBatch]:
    """The placed pieces as one Arrow batch, if there are any."""
    if placed:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [pa.binary() if n == "ids" else pa.int64() for n in names]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*placed, strict=True), types, strict=True)], names)
