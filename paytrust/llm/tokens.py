"""Cut texts into stretches that a tokenizer treats independently.

A stretch is some white space and what follows it up to the next white space.
Neither vocabulary family used here has a token that spans the border before a
space, so a stretch has the same tokens in every text, and each distinct
stretch is tokenized once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from paytrust.llm.texts import Texts

KNOWN_STRETCHES = 300_000
#: How much text is cut at once; the more it is, the fewer stretches are looked up again.
TOKEN_BYTES = 2 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def occurrences(texts: Texts, sign: bytes) -> Iterator[int]:
    """Where a string begins within a text, leftmost first and without overlaps."""
    data = texts.buf.tobytes()
    at = data.find(sign)
    while at >= 0:
        end = int(texts.offsets[np.searchsorted(texts.offsets, at, "right")])
        inside = at + len(sign) <= end
        if inside:
            yield at
        at = data.find(sign, at + len(sign) if inside else end)


def stretches(texts: Texts, special: Iterable[bytes] = ()) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All stretches, encoded as a dictionary, and each text's first stretch (one entry more than texts).

    The border lies between a byte that surely ends no white-space character
    and a space or line feed; where that is unsure, the stretch goes on.  Each
    special string is a stretch of its own.
    """
    buf = texts.buf
    gap = (buf == 32) | (buf == 10)
    solid = (buf > 32) & (buf < 127)
    # After a character of two bytes led by C3 or higher, or one of three or more that starts above E3.
    solid[1:] |= (buf[1:] >= 128) & (buf[:-1] >= 0xC3) & (buf[:-1] < 0xE0)
    border = np.zeros(len(buf) + 1, bool)
    border[1:-1] = gap[1:] & solid[:-1]
    for sign in special:
        for at in occurrences(texts, sign):
            border[at : at + len(sign) + 1] = False
            border[[at, at + len(sign)]] = True
    border[texts.offsets[:-1]] = True
    border[len(buf)] = False
    starts = np.flatnonzero(border)
    ends = np.append(starts[1:], len(buf)) if len(starts) else starts
    offsets = np.append(starts, ends[-1:] if len(starts) else [0]).astype(np.int32)
    array = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(buf)])
    return array.dictionary_encode(), np.searchsorted(starts, texts.offsets)


class Known:
    """Remembers what was computed for a stretch, for one task, up to a fixed number of stretches."""

    def __init__(self, compute):
        self.compute = compute
        self.seen: dict[bytes, int] = {}
        self.values = np.zeros(0, object)

    def __call__(self, distinct: list[bytes]) -> np.ndarray:
        """One value per stretch."""
        if len(self.seen) > KNOWN_STRETCHES:
            self.seen, self.values = {}, self.values[:0]
        at = np.fromiter((self.seen.get(s, -1) for s in distinct), np.int64, len(distinct))
        new = np.flatnonzero(at < 0)
        if len(new):
            values = self.compute([distinct[i] for i in new])
            at[new] = np.arange(len(self.values), len(self.values) + len(new))
            self.seen.update((distinct[i], int(at[i])) for i in new)
            self.values = np.concatenate([self.values, values]) if len(self.values) else values
        return self.values[at]
