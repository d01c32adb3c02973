"""Find and collapse stretches of text that repeat themselves over and over.

A run is a stretch of words with period q, at least four periods long, that
cannot be extended.  The same stretch without its first q words is equal to
the stretch q words earlier, so every run is a maximal pair: two places with
equal words from there on, different words before them and after them.

Maximal pairs come from the suffix array and its tree of LCP intervals, walked
from the leaves up.  Each interval lists its places in order, each labelled with
the class of the word to its left, and only neighbours of different classes
are paired: equal stretches that overlap by two thirds lie one smallest period
apart.  A pair whose distance is at most a third of its length is a run as
it stands.

Most texts have no run.  A run's groups of five words all recur within it, so
only unbroken stretches of such groups are sorted.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paytrust.llm.repeats import rest
from paytrust.llm.texts import STEP, Texts, map_texts, mix, owners

#: A run has at least so many periods and so many words.
PERIODS, WORDS = 4, 6
#: In the shortest runs, equal stretches share at least so many words.
GRAM = 5


def recurring(words: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Where a group of GRAM words starts that also starts elsewhere in the same part."""
    n = len(words) - GRAM + 1
    if n <= 1:
        return np.zeros(0, np.int64)
    gram = mix(part[:n].astype(np.uint64))
    for i in range(GRAM):
        gram = gram * np.uint64(STEP) + words[i : i + n]
    inside = np.flatnonzero(part[:n] == part[GRAM - 1 :])
    gram = mix(gram[inside])
    order = np.argsort(gram)
    same = gram[order[1:]] == gram[order[:-1]]
    return np.sort(inside[order[np.append(same, False) | np.append(False, same)]]) if len(order) else inside


def stretches(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of words that may lie in runs, and the number of the unbroken stretch that each belongs to."""
    place, part = np.arange(len(words)), text
    while True:
        at = recurring(words[place], part)
        inside = np.zeros(len(place), bool)
        for i in range(GRAM):
            inside[at + i] = True
        if inside.all():
            return place, part
        place, part = place[inside], part[inside]
        part = np.cumsum(np.append(0, (place[1:] != place[:-1] + 1) | (part[1:] != part[:-1])))[: len(place)]


def suffixes(words: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The suffix array of parts that end where the next begins, by doubling the sorted length."""
    end = np.searchsorted(part, part, "right")
    _, rank = np.unique(words, return_inverse=True)
    _, rank = np.unique(part * (rank.max() + 1) + rank, return_inverse=True)
    n, length = len(words), 1
    place = np.arange(n)
    while rank.max() + 1 < n:
        later = place + length
        next_ = np.where(later < end, rank[np.minimum(later, n - 1)] + 1, 0)
        _, rank = np.unique(rank * (n + 1) + next_, return_inverse=True)
        length *= 2
    return np.argsort(rank)


def prefixes(suffix: np.ndarray, words: np.ndarray, part: np.ndarray) -> list[int]:
    """How many words each suffix of the array shares with the next one."""
    n = len(suffix)
    _, number = np.unique(words, return_inverse=True)
    number = number.tolist()
    end = np.searchsorted(part, part, "right").tolist()
    after = np.empty(n, np.int64)
    after[suffix[:-1]] = suffix[1:]
    after[suffix[-1]] = -1
    found, same = [0] * n, 0
    for i, j in enumerate(after.tolist()):
        if j < 0 or end[i] != end[j]:
            same = 0
            continue
        most = end[i] - max(i, j)
        while same < most and number[i + same] == number[j + same]:
            same += 1
        found[i] = same
        same = max(0, same - 1)
    return np.array(found)[suffix].tolist()


def pairs(suffix: list[int], shared: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs (first place, distance, shared words) whose distance is at most a third of what they share.

    `left` is the class of the word before each place.
    """
    open_: list[tuple[int, list[int]]] = []
    for place, below in zip(suffix, shared, strict=True):
        held = [place]
        while open_ and open_[-1][0] >= below:
            depth, other = open_.pop()
            few, held = (held, other) if len(held) < len(other) else (other, held)
            reach = depth // (PERIODS - 1)
            for x in few:
                at = bisect_left(held, x)
                if at and x - (y := held[at - 1]) <= reach and left[x] != left[y]:
                    yield y, x - y, depth
                if at < len(held) and (y := held[at]) - x <= reach and left[x] != left[y]:
                    yield x, y - x, depth
            if len(few) * 8 > len(held):
                held = sorted(held + few)
            else:
                for x in few:
                    insort(held, x)
        if below >= GRAM:
            open_.append((below, held))


def runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs, by start and then period.

    `words` are the hashed words of some texts, and `first` is each text's
    first word, with one entry more than texts.
    """
    text = owners(first)
    place, part = stretches(words, text)
    if not len(place):
        return place, place, place
    suffix = suffixes(words[place], part)
    shared = prefixes(suffix, words[place], part)
    _, left = np.unique(words[np.maximum(0, place - 1)], return_inverse=True)
    # A text's first word has nothing before it, which differs from all else.
    left = np.where(place == first[text[place]], -1 - place, left)
    found = np.array(list(pairs(suffix.tolist(), shared, left.tolist())), np.int64).reshape(-1, 3)
    start, period, length = place[found[:, 0]], found[:, 1], found[:, 1] + found[:, 2]
    long = length >= WORDS
    start, period, length = start[long], period[long], length[long]
    # A long run also gives pairs a multiple of its period apart.
    order = np.lexsort((period, length, start))
    start, period, length = start[order], period[order], length[order]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    start, period, length = start[new], period[new], length[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


@dataclass
class Words:
    """The words of some texts: where they start and end, and each text's first one."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def collapse(texts: Texts) -> dict[str, pa.Array]:
    """The runs of each text, and the text without all but each run's first period."""
    words = Words(texts, *texts.words())
    first = words.first
    start, length, period = runs(texts.hashes(words.starts, words.ends), first)
    border = np.searchsorted(start, first)
    own = start - np.repeat(first[:-1], np.diff(border))
    fields = [pa.array(x) for x in (own, length, period)]
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return {
        "runs": pa.ListArray.from_arrays(pa.array(border, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
        "collapsed": rest(words, np.cumsum(change)[:-1] == 0),
    }


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Every whole text's runs, and the text with each run cut to its first period.

    `runs` lists start (word number, from 0), length and period in words, by
    start and then period; `collapsed` holds the other words, joined by single spaces.
    A null or empty text has no run and an empty `collapsed`.  One row per
    input row, with its other columns; of those, `runs` and `collapsed` are replaced.
    """
    return map_texts(documents.drop("runs", "collapsed"), collapse, "runs array<struct<start long, length long, period long>>, collapsed string")

