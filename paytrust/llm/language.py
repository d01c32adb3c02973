"""Tell the language of a text by a string kernel.

Two texts are alike by the share of letter n-grams, from one byte to four, that
both hold; how often they hold them does not matter.  The n-grams are hashed, so
that a text is a row of flags.  A bounded number of labelled texts is used to
fit one ridge regression for each language on the texts' likeness to some of them,
the landmarks (Nystroem's approximation of the whole kernel matrix).

The regression is linear in the likeness, and that in the flags.  Both are
folded into one matrix, and scoring is a product of flags and matrix for many
texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from paytrust.llm.texts import STEP, Texts, map_texts, mix, owners

LONGEST = 4
FLAGS = 1 << 15
#: At most so many labelled texts are used to fit the model, shared evenly among languages.
TRAINING_ROWS = 4000
LANDMARKS = 512
RIDGE = 1e-3
UNKNOWN = "und"
#: So many texts are scored by one product.
BATCH = 256
#: Letters keep their bytes, without regard to A-Z or a-z; other ASCII characters only part words.
SYMBOLS = np.arange(256, dtype=np.uint64)
SYMBOLS[:128] = 32
SYMBOLS[65:91] = SYMBOLS[97:123] = np.arange(97, 123)


def presence(texts: Texts) -> Iterator[np.ndarray]:
    """For each n-gram hash, whether each text holds it; so many texts at a time."""
    symbols = SYMBOLS[texts.buf]
    text = owners(texts.offsets)
    for low in range(0, len(texts), BATCH):
        high = min(len(texts), low + BATCH)
        part = slice(texts.offsets[low], texts.offsets[high])
        own, row = symbols[part], text[part] - low
        flags = np.zeros((high - low) * FLAGS, bool)
        gram = np.zeros(len(own), np.uint64)
        for size in range(1, min(LONGEST, len(own)) + 1):
            n = len(own) - size + 1
            gram = gram[:n] * np.uint64(STEP) + own[size - 1 :] + np.uint64(1)
            inside = row[:n] == row[size - 1 :]
            flags[(row[:n] * FLAGS + (mix(gram) >> np.uint64(32)).astype(np.int64) % FLAGS)[inside]] = True
        yield flags.reshape(-1, FLAGS)


def scaled(flags: np.ndarray) -> np.ndarray:
    """Rows of unit length, whose products are the kernel."""
    return flags.astype(np.float32) / np.sqrt(np.maximum(1, flags.sum(1)), dtype=np.float32)[:, None]


def has_letter(texts: Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    letters = np.zeros(256, bool)
    letters[65:91] = letters[97:123] = True
    found = texts.per_text(letters[texts.buf]) > 0
    for i in np.flatnonzero(~found & (texts.per_text(texts.buf > 127) > 0)):
        text = texts.buf[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(map(str.isalpha, text))
    return found


@dataclass
class Languages:
    """Names of the languages, and for each its weight of every n-gram and its constant."""

    names: list[str]
    weights: np.ndarray
    constant: np.ndarray

    def shares(self, texts: Texts) -> np.ndarray:
        """How strongly each text speaks for each language, adding up to 1."""
        found = [scaled(flags) @ self.weights + self.constant for flags in presence(texts)]
        found = np.clip(np.concatenate([np.zeros((0, len(self.names))), *found]), 1e-6, 1)
        return found / found.sum(1, keepdims=True)

    def predict(self, texts: Texts) -> dict[str, pa.Array]:
        """Each text's language, and how strongly it speaks for it."""
        known = has_letter(texts) & bool(self.names)
        if not self.names:
            return {"lang_pred": pa.array([UNKNOWN] * len(texts), pa.string()), "score": np.zeros(len(texts))}
        shares = self.shares(texts)
        best = shares.argmax(1)
        names = np.array([*self.names, UNKNOWN], object)[np.where(known, best, len(self.names))]
        return {"lang_pred": pa.array(names, pa.string()), "score": np.where(known, shares[np.arange(len(best)), best], 0.0)}


def fit(flags: np.ndarray, language: np.ndarray, names: list[str], landmarks: int = LANDMARKS) -> Languages:
    """Fit the regressions on texts' flags and the numbers of their languages."""
    if not names:
        return Languages([], np.zeros((FLAGS, 0), np.float32), np.zeros(0))
    # Every language gives landmarks in turn.
    turn = np.zeros(len(language), np.int64)
    for i in range(len(names)):
        own = np.flatnonzero(language == i)
        turn[own] = np.arange(len(own))
    marks = scaled(flags[np.argsort(turn, kind="stable")[:landmarks]])
    size, axes = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    real = size > 1e-6 * size[-1]
    root = axes[:, real] / np.sqrt(size[real])
    near = np.concatenate([scaled(flags[i : i + BATCH]) @ marks.T for i in range(0, len(flags), BATCH)]) @ root
    near = np.append(near, np.ones((len(near), 1)), 1)
    # Every language weighs the same, however many texts it has.
    weight = (1 / np.bincount(language, minlength=len(names)))[language][:, None]
    wanted = (language[:, None] == np.arange(len(names))).astype(np.float64)
    found = np.linalg.solve((near * weight).T @ near + RIDGE * np.eye(near.shape[1]), (near * weight).T @ wanted)
    return Languages(names, (marks.T @ (root @ found[:-1])).astype(np.float32), found[-1])


def train(labelled: DataFrame, most: int = TRAINING_ROWS) -> Languages:
    """Fit the model on rows with `text` and `lang`.

    At most `most` rows are used, the same number of each language, chosen by
    a hash of the text.  Rows with a null in either column, or an empty text, teach nothing.
    """
    rows = labelled.select("lang", "text").where("lang is not null and text != ''")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return fit(np.zeros((0, FLAGS), bool), np.zeros(0, np.int64), names)
    each = max(1, most // len(names))
    # Texts are thinned where they are read, to about twice as many as needed; then the first ones are taken.
    share = F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, 2 * each / sizes[n] + 20 / sizes[n]))])
    key = F.xxhash64("text")
    rows = rows.withColumn("key", key).where(F.pmod("key", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def flagged(texts: Texts) -> dict[str, pa.Array]:
        return {"flags": pa.array([row.tobytes() for flags in presence(texts) for row in np.packbits(flags, axis=1)], pa.binary())}

    first = F.row_number().over(Window.partitionBy("lang").orderBy("key", "flags"))
    found = map_texts(rows, flagged, "flags binary").withColumn("place", first).where(F.col("place") <= each).toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])
    flags = np.unpackbits(np.frombuffer(b"".join(found["flags"].to_pylist()), np.uint8).reshape(-1, FLAGS // 8), axis=1).astype(bool)
    return fit(flags, np.searchsorted(names, found["lang"].to_pylist()), names)


def identify(documents: DataFrame, model: Languages) -> DataFrame:
    """The language of every whole text (`lang_pred`), and how strongly it speaks for it (`score`, 0 to 1).

    A text that is null or has no letter is `und`, with score 0; so is every
    text where the model has learned no language.  One row per input row; of
    the other columns only doc_id is kept.
    """
    return map_texts(documents.select("doc_id", "text"), model.predict, "lang_pred string, score double")
