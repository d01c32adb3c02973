"""Token counts by rank-synchronous merging of ragged arrays.

The distinct stretches of a batch lie one after another in one array of
symbols.  In each step every stretch merges its own lowest-ranked pair, all
stretches at once; a stretch is finished when no pair of its symbols is in the
vocabulary.  What is left are its tokens.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame, functions as F

from paytrust.llm.texts import Texts, map_texts
from paytrust.llm.tokens import TOKEN_BYTES, Known, stretches, tokenizer_path

NONE = np.int64(1) << 40
SPACE = 0x2581


class Merges:
    """The merges of a SentencePiece BPE vocabulary with byte fallback, as sorted arrays."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = {
            model.id_to_piece(i): model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        symbols = {c: i for i, c in enumerate(sorted({c for p in pieces for c in p} | set(pieces)))}
        self.unknown = len(symbols)
        self.of_char = np.full(0x110000, self.unknown, np.int64)
        for piece, i in symbols.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        # How many tokens a symbol is: one, or its UTF-8 bytes where the vocabulary lacks it.
        self.cost = np.array([1 if s in pieces else len(s.encode()) for s in symbols] + [0])
        order = {score: i for i, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        found = sorted(
            (symbols[p[:i]] * (self.unknown + 1) + symbols[p[i:]], order[score], symbols[p])
            for p, score in pieces.items()
            for i in range(1, len(p))
            if p[:i] in symbols and p[i:] in symbols
        )
        self.pairs, self.ranks, self.made = (np.array(x, np.int64) for x in zip(*found, strict=True))

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; NONE where there is no merge."""
        pair = left * (self.unknown + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        hit = self.pairs[at] == pair
        return np.where(hit, self.ranks[at], NONE), self.made[at]

    def count(self, stretches: list[bytes]) -> np.ndarray:
        """The number of tokens of each stretch."""
        texts = [s.decode() for s in stretches]
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        chars[chars == 32] = SPACE
        symbol = self.of_char[chars]
        owner = np.repeat(np.arange(len(texts)), lengths)
        # Characters outside the vocabulary never merge; each costs its UTF-8 bytes.
        width = 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000)
        total = np.bincount(owner, np.where(symbol == self.unknown, width, 0), len(texts)).astype(np.int64)

        rank, made = np.full(len(symbol), NONE), np.zeros(len(symbol), np.int64)
        rank[:-1], made[:-1] = self.lookup(symbol[:-1], symbol[1:])
        rank[:-1][owner[1:] != owner[:-1]] = NONE
        while len(symbol):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            size = np.diff(np.append(first, len(symbol)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            over = lowest == NONE
            if over.any():
                total += np.bincount(owner[over], self.cost[symbol[over]], len(texts)).astype(np.int64)
                go = ~over
                symbol, owner, rank, made, lowest = symbol[go], owner[go], rank[go], made[go], lowest[go]
                if not len(symbol):
                    break
            hit = rank == lowest
            # Of overlapping pairs, as in a run of one letter, every other one merges, from the left.
            places = np.arange(len(hit))
            run = places - np.maximum.accumulate(np.where(hit, -1, places))
            hit &= run % 2 == 1
            # A run that begins at the array's first place has no place before it.
            if rank[0] == lowest[0]:
                lead = int(np.argmin(np.append(rank == lowest, False)))
                hit[:lead] = np.arange(lead) % 2 == 0
            symbol = np.where(hit, made, symbol)
            stay = np.append(True, ~hit[:-1])
            symbol, owner, rank, made = symbol[stay], owner[stay], rank[stay], made[stay]
            merged = np.flatnonzero(hit[stay])
            touched = np.unique(np.concatenate([merged, merged[merged > 0] - 1]))
            right = np.minimum(touched + 1, len(symbol) - 1)
            rank[touched], made[touched] = self.lookup(symbol[touched], symbol[right])
            rank[touched[(touched == right) | (owner[touched] != owner[right])]] = NONE
        return total


@cache
def merges(path: str) -> Merges:
    """The vocabulary, read once per Python worker."""
    return Merges(path)


def count_tokens(documents: DataFrame, folder: str | None = None, vocabulary: str = "piece_bpe_32k.model", limit: int = 4096) -> DataFrame:
    """UTF-8 bytes and tokens of every whole text, and whether it has more than `limit` tokens.

    One row per input row; a null or empty text has none.  Other columns than
    doc_id and text are ignored.  The vocabulary file lies in `folder`, which
    every executor must have.
    """
    path = tokenizer_path(vocabulary, folder)

    def make(texts: Texts) -> dict[str, np.ndarray]:
        # The library puts a space before each text that is not empty.
        length = np.diff(texts.offsets)
        begins = texts.offsets[:-1][length > 0]
        offsets = np.append(0, np.cumsum(length + (length > 0)))
        spaced, first = stretches(Texts(np.insert(texts.buf, begins, 32), offsets))
        if path not in known:
            known[path] = Known(merges(path).count)
        tokens = np.append(0, np.cumsum(known[path](spaced.dictionary.to_pylist())[spaced.indices.to_numpy()]))
        return {"n_bytes": length, "n_tokens": (tokens[first[1:]] - tokens[first[:-1]]).astype(np.int64)}

    known: dict[str, Known] = {}
    counted = map_texts(documents.select("doc_id", "text"), make, "n_bytes long, n_tokens long", most=TOKEN_BYTES)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
