"""Group documents whose word n-grams overlap, by a size-aware Jaccard join.

Small sets are joined through subsets: two sets that overlap enough share a
subset of the required size.  Large sets are joined through inverted lists of
their rarest n-grams.  The boundary lies where enumerating subsets starts to
cost more than reading lists.

Groups of thousands of near copies would give millions of pairs.  So a first
pass compares each set with a few sets of its lists and groups what is linked; a
second pass compares everything that shares a list but is still in different
groups.  No link between two groups is lost, and no group is spelled out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from paytrust.llm.texts import LOWER_CODES, STEP, Texts, free_shuffles, map_texts, mix, numbered, passing_workspace, pieces, taken, windows
from paytrust.operators.components import components
from paytrust.session import materialize

WORDS = 5
#: Two sets link when 100 * intersection >= SHARE * union.
SHARE = 80
#: How many of the most frequent n-grams are ranked by frequency, and the least count within a task; both only affect speed.
RANKED = 1 << 18
LEAST = 4
#: With how many others each set is compared in the first pass.
MET = 4
MARKS = 512
#: Bits by which rows are told apart that a list may ask for; only affects speed.
SLOTS = 1 << 25


def overlap(n: int | np.ndarray, m: int | np.ndarray) -> int | np.ndarray:
    """The smallest intersection with which sets of n and m members link."""
    return -(-SHARE * (n + m) // (100 + SHARE))


def sets(texts: Texts) -> Iterator[np.ndarray]:
    """The sorted, distinct n-gram hashes of each text; a shorter text is one n-gram, one without words has none."""
    starts, ends, first = texts.words()
    words = texts.hashes(starts, ends, LOWER_CODES)
    at, grams = windows(words, first, WORDS)
    begin = np.searchsorted(at, first)
    for i, n in enumerate(np.diff(first)):
        if n >= WORDS:
            yield np.unique(grams[begin[i] : begin[i + 1]])
        else:
            h = np.full(1 if n else 0, n, np.uint64)
            for word in words[first[i] : first[i + 1]]:
                h = mix(h * np.uint64(STEP) + word)
            yield h


def identity(members: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mix(np.array([mix(members).sum(dtype=np.uint64) + np.uint64(len(members))]))[0].view(np.int64))


def identities(texts: Texts) -> dict[str, np.ndarray]:
    """Size, hash and marks of each text's set."""
    found = [(len(s), identity(s), marks(s)) for s in sets(texts)]
    return {"n_shingles": [f[0] for f in found], "set_id": [f[1] for f in found], "marks": pa.array([f[2] for f in found], pa.list_(pa.int64()))}


def marks(members: np.ndarray) -> np.ndarray:
    """For each of MARKS hash values, whether an odd number of members has it, as bits of 64-bit numbers."""
    return np.packbits(np.bincount((members % np.uint64(MARKS)).astype(np.int64), minlength=MARKS) & 1 > 0).view(np.int64)


def alike(n: str, marked: str, m: str, other: str) -> F.Column:
    """Whether two sets may still link by their marks, which differ in no more places than the sets have different members."""
    differ = sum((F.bit_count(F.col(marked)[i].bitwiseXOR(F.col(other)[i])) for i in range(1, MARKS // 64)), F.bit_count(F.col(marked)[0].bitwiseXOR(F.col(other)[0])))
    return differ <= F.col(n) + F.col(m) - 2 * F.ceil(F.lit(SHARE) * (F.col(n) + F.col(m)) / (100 + SHARE))


def outline(members: np.ndarray) -> bytes:
    """Marks like those of `marks`, but with two to four bits for each member, so that they also tell large sets apart."""
    size = max(MARKS, 1 << int(2 * len(members) - 1).bit_length())
    return np.packbits(np.bincount((members % np.uint64(size)).astype(np.int64), minlength=size) & 1 > 0).tobytes()


def differences(a: bytes, b: bytes) -> int:
    """In how many places two outlines differ, the longer one folded to the length of the shorter."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)))).sum())


def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
    """The n-grams that are in at least LEAST of the sets, and in how many; empties the list."""
    grams = np.concatenate([np.zeros(0, np.uint64), *held])
    held.clear()
    grams.sort()
    # Most n-grams are rare, so only the others are copied.
    last = grams[LEAST - 1 :]
    often = np.unique(last[last == grams[: len(last)]])
    n = np.searchsorted(grams, often, "right") - np.searchsorted(grams, often)
    return pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(n)], ["gram", "n"])


def frequent(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams and about how many documents hold them, sorted by hash.

    Each task reports the n-grams that repeat among its own documents.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, texts in pieces(batch, "text"):
                held += sets(texts)
                if sum(map(len, held)) > 4_000_000:
                    yield repeated(held)
        yield repeated(held)

    counts = documents.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "gram").limit(RANKED).toArrow()
    gram, n = top["gram"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(gram)
    return gram[order], n[order]


def light_cost(n: int) -> int:
    """How many subsets a set of n members is listed under."""
    return sum(comb(n, overlap(n, m)) for m in partners(n))


def partners(n: int) -> range:
    """The sizes with which a set of n members can link."""
    return range(-(-SHARE * n // 100), 100 * n // SHARE + 1)


def boundary(list_length: float) -> int:
    """The largest size up to which subsets cost less than reading lists of the given mean length."""
    n = 0
    while light_cost(n + 1) <= max(2.0, list_length) * (n + 1 - overlap(n + 1, partners(n + 1)[0]) + 1) and n < 30:
        n += 1
    return n


def subsets(members: np.ndarray) -> np.ndarray:
    """Hashes of the subsets that decide whether a small set links, one group for each partner size."""
    n, found = len(members), []
    for m in partners(n):
        picked = np.array(list(combinations(range(n), overlap(n, m))), np.int64)
        found.append(mix(mix(members)[picked].sum(1, dtype=np.uint64) + np.uint64(min(n, m) << 20 | max(n, m))))
    return np.concatenate(found)


def listings(ranked: tuple[np.ndarray, np.ndarray], light: int) -> Callable[[Texts], pa.RecordBatch]:
    """Makes the rows (list, set, size, place in the set) under which texts are listed."""
    gram, count = ranked
    least = partners(light + 1)[0]

    def make(texts: Texts) -> pa.RecordBatch:
        lists, names, sizes, places = [np.zeros(0, np.uint64)], [], [], [np.zeros(0, np.int64)]
        for s in sets(texts):
            n, name, groups = len(s), identity(s), []
            if 0 < n <= light:
                own = subsets(s)
                groups.append((own, np.full(len(own), -1)))
            if n >= least:
                length = n - overlap(n, partners(n)[0]) + 1
                if len(gram):
                    at = np.minimum(np.searchsorted(gram, s), len(gram) - 1)
                    often = np.where(gram[at] == s, count[at], 0)
                    s = s[np.argsort(often, kind="stable")] if often.any() else s
                groups.append((s[:length], np.arange(length)))
            for own, place in groups:
                lists.append(own)
                places.append(place)
                names.append(np.full(len(own), name))
                sizes.append(np.full(len(own), n))
        flat = [np.concatenate([np.zeros(0, np.int64), *x]) for x in (names, sizes, places)]
        columns = [np.concatenate(lists).view(np.int64), flat[0], flat[1].astype(np.int32), flat[2].astype(np.int32)]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["list", "set_id", "n", "place"])

    return make


def possible(n: str, place: str, m: str, other: str) -> F.Column:
    """Whether sets of n and m members that share the members at these places can overlap enough."""
    needed = F.ceil(F.lit(SHARE) * (F.col(n) + F.col(m)) / (100 + SHARE))
    rest = F.least(F.col(n) - F.col(place), F.col(m) - F.col(other))
    return (100 * F.least(n, m) >= SHARE * F.greatest(n, m)) & ((F.col(place) < 0) | (rest >= needed))


def undecided(pairs: DataFrame, outlines: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that may link by their outlines (set_id, size, outline), which differ in no more places than the sets."""
    a = outlines.select(F.col("set_id").alias("a"), F.col("size").alias("n"), F.col("outline").alias("a_outline"))
    b = outlines.select(F.col("set_id").alias("b"), F.col("size").alias("m"), F.col("outline").alias("b_outline"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = (batch.column(c).to_numpy() for c in ("n", "m"))
            apart = [differences(x.as_py(), y.as_py()) for x, y in zip(batch.column("a_outline"), batch.column("b_outline"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(np.array(apart, np.int64) <= n + m - 2 * overlap(n, m)))

    return pairs.join(a, "a").join(b, "b").select("a", "b", "n", "m", "a_outline", "b_outline").mapInArrow(run, "a long, b long")


def likely(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows whose `key`, a hash, may be among those of `asked`.

    Each key sets one of SLOTS bits, which are short enough to broadcast for
    any number of keys.  So before a join with a long list, few other rows are moved.
    """
    slot = F.col("key").bitwiseAND(F.lit(SLOTS - 1))
    words = asked.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits"))
    held = rows.withColumn("word", F.shiftright(slot, 6)).join(F.broadcast(words), "word")
    return held.where("shiftright(bits, cast(key & 63 as int)) & 1 = 1").drop("word", "bits")


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that link, by comparing their whole texts."""
    a = texts.select(F.col("set_id").alias("a"), F.col("text").alias("a_text"))
    b = texts.select(F.col("set_id").alias("b"), F.col("text").alias("b_text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                left, right = ([s for _, t in pieces(part, name) for s in sets(t)] for name in ("a_text", "b_text"))
                same = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)]
                link = [i >= overlap(len(x), len(y)) for i, x, y in zip(same, left, right, strict=True)]
                yield part.select(["a", "b"]).filter(pa.array(link, pa.bool_()))

    return pairs.join(a, "a").join(b, "b").select("a", "b", "a_text", "b_text").mapInArrow(run, "a long, b long")


def join(documents: DataFrame) -> DataFrame:
    """Size of every document's n-gram set, and the smallest id of its group (columns n_shingles, component_id).

    Two documents are in one group when a chain of links joins them.  Copies
    share one set and are compared once.  One row per input row: repeated
    rows are copies, and a text that is null or has no words is alone, with no
    n-grams.  Null ids are the largest.  Other columns than doc_id and text
    are ignored.
    """
    found = grouped(documents.select("doc_id", "text"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("name"))
    return found.select("doc_id", "n_shingles", alone.alias("component_id"))


def grouped(documents: DataFrame) -> DataFrame:
    """All columns but the text, with each row's n_shingles, its group of sets (`group`) and that group's smallest id (`name`)."""
    spark = documents.sparkSession
    named = materialize(map_texts(documents.withColumn("text_key", F.xxhash64("text")), identities, "n_shingles long, set_id long, marks array<long>"))
    ranked = frequent(documents)
    # The mean length of the list that an n-gram is in, over the n-grams that repeat.
    light = boundary(float((ranked[1] ** 2).sum() / max(1, ranked[1].sum())) ** 0.5)

    # The lists and texts take much room, so they go as soon as the groups are known.
    with passing_workspace(spark, "ngram-join") as folder:
        make = listings(ranked, light)
        listed = documents.select("text").mapInArrow(
            lambda batches: (make(texts) for batch in batches for _, texts in pieces(batch, "text")), "list long, set_id long, n int, place int"
        )
        in_list = Window.partitionBy("list").orderBy(F.xxhash64("list", "set_id"), "set_id")
        before = {f"{c}_before": F.lag(c).over(in_list) for c in ("set_id", "n", "place")}
        rows = listed.withColumns(before | {"set_id_after": F.lead("set_id").over(in_list)})
        rows = rows.where("set_id != set_id_before or set_id != set_id_after")
        rows.write.parquet(f"{folder}/lists")
        rows = spark.read.parquet(f"{folder}/lists")
        free_shuffles(spark)

        # One text stands for all copies of a set; ids can be null or have several texts, so it is found by id and content.
        best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("best")
        first = named.groupBy("set_id").agg(best, F.first("marks").alias("marks"), F.first("n_shingles").alias("size"))
        first = materialize(first.select("set_id", F.col("best.doc_id").alias("first_id"), F.col("best.text_key").alias("first_key"), "marks", "size"))

        def written(df: DataFrame, name: str) -> DataFrame:
            """Read from a file, rows have a known size, and no text is shuffled to meet a short list."""
            df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
            free_shuffles(spark)
            return spark.read.parquet(f"{folder}/{name}")

        def fetched(pairs: DataFrame, name: str, made: Callable[[DataFrame], DataFrame] = lambda texts: texts) -> DataFrame:
            """What `made` makes of the texts of the sets that are in a pair, with set_id and size; repeated rows repeat."""
            asked = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
            asked = written(first.join(asked, "set_id").select("set_id", "size", "first_id", "first_key"), f"{name}_sets")
            held = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
            held = likely(held.withColumn("key", F.xxhash64("doc_id", "text_key")), asked.select(F.xxhash64("first_id", "first_key").alias("key")))
            held = made(held).join(asked, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key")))
            return held.drop("doc_id", "text_key", "key", "first_id", "first_key")

        def linked(pairs: DataFrame, name: str) -> DataFrame:
            """The pairs that link.  Outlines are a small part of the texts and settle most other pairs, so few texts are moved."""
            outlines = fetched(pairs, f"{name}_outlined", lambda rows: map_texts(rows, lambda texts: {"outline": [outline(s) for s in sets(texts)]}, "outline binary"))
            pairs = written(undecided(pairs, written(outlines.dropDuplicates(["set_id"]), f"{name}_outlines")), f"{name}_undecided")
            texts = written(fetched(pairs, name).select("set_id", "text").dropDuplicates(["set_id"]), f"{name}_texts")
            return written(verified(pairs, texts), f"{name}_links")

        # Every list has its own random order, so a set meets others in each; it is compared with those it meets most.
        met = rows.where("set_id != set_id_before").where(possible("n_before", "place_before", "n", "place"))
        met = met.groupBy("set_id", F.col("set_id_before").alias("other")).count()
        marked = first.select(F.col("set_id").alias("other"), F.col("marks").alias("other_marks"), F.col("size").alias("other_size"))
        met = met.join(first, "set_id").join(marked, "other").where(alike("size", "marks", "other_size", "other_marks"))
        most = F.row_number().over(Window.partitionBy("set_id").orderBy(F.desc("count"), "other"))
        near = met.withColumn("order", most).where(F.col("order") <= MET)
        near = written(near.select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct(), "near")
        links = linked(near, "near")
        groups = materialize(components(links))

        placed = first.join(groups, first.set_id == groups.id, "left").select("set_id", F.coalesce("component_id", "set_id").alias("group"))
        whole = Window.partitionBy("list")
        lists = rows.select("list", "set_id", "n", "place").join(placed, "set_id").withColumns({"low": F.min("group").over(whole), "high": F.max("group").over(whole)})
        # Few lists are left, so marks are added only now.
        lists = written(lists.where("low != high").drop("low", "high").distinct(), "divided").join(first.select("set_id", "marks"), "set_id")
        x, y = (lists.select("list", *[F.col(c).alias(f"{side}_{c}") for c in ("set_id", "n", "place", "group", "marks")]) for side in "xy")
        far = x.join(y, "list").where((F.col("x_set_id") < F.col("y_set_id")) & (F.col("x_group") != F.col("y_group")) & possible("x_n", "x_place", "y_n", "y_place") & alike("x_n", "x_marks", "y_n", "y_marks"))
        far = far.select(F.col("x_set_id").alias("a"), F.col("y_set_id").alias("b")).distinct()
        far = written(far.join(near, ["a", "b"], "left_anti"), "far")
        groups = materialize(components(links.union(linked(far, "far"))))

    # A group is named after its smallest document.
    grouped_sets = first.join(groups, first.set_id == groups.id).select("set_id", "first_id", "component_id")
    names = materialize(grouped_sets.groupBy("component_id").agg(F.min("first_id").alias("name")).join(grouped_sets, "component_id").select("set_id", "name", "component_id"))
    own = first.select("set_id", "first_id").join(names, "set_id", "left").select("set_id", F.coalesce("name", "first_id").alias("name"), F.coalesce("component_id", "set_id").alias("group"))
    return named.join(materialize(own), "set_id").drop("set_id", "marks", "text_key")


def distinct_documents(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each group one row with the smallest id stays, with all its columns.

    Null ids are the largest.  Every text without words stays.
    """
    rows = numbered(documents)
    found = grouped(rows.select("row", "given.doc_id", "given.text"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("best")
    kept = found.groupBy("group", F.when(F.col("n_shingles") == 0, F.col("row")).alias("alone")).agg(best).select("best.row")
    return taken(rows, kept.withColumn("times", F.lit(1)))
