"""Near-duplicate documents by the Jaccard similarity of their word 5-grams.

Documents with one and the same set of 5-grams form a class and are compared
once. MinHash bands bring classes together that may be similar: groups of classes
connected by bands are compared as a whole, or band by band where that moves fewer
rows, as in a long chain of loosely similar texts. Within such a group, pairs are compared a few MinHash values at a time, and a pair is
dropped as soon as the probability that it reaches the threshold, given the
matches so far, falls below a tolerance. The exact similarity decides about
the rest.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.links import LocalGroups, connected_components, map_pairs_of_blocks, rows_spread, spread
from payledger.sinks.store import checkpoint
from payledger.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8
#: A pair at the threshold shares one of 50 bands of 7 values, but for 8 in a million.
BANDS, BAND_VALUES = 50, 7
#: MinHash values compared at a time and in all, and the least chance at which a pair stays.
STEP, COMPARED, TOLERANCE = 16, 128, 1e-7
#: ASCII bytes other than letters and digits part words.
WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
#: So do punctuation, spaces and control characters beyond ASCII.
WIDE_MARKS = frozenset(c for c in map(chr, range(128, 0x20000)) if unicodedata.category(c)[0] in "PZ" or unicodedata.category(c) == "Cc")
SPREAD = np.random.default_rng(3)
SLOPES = SPREAD.integers(0, 1 << 31, BANDS * BAND_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = SPREAD.integers(0, 1 << 32, BANDS * BAND_VALUES, dtype=np.uint32)
MIXERS = SPREAD.integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 6364136223846793005
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full((1 << bits) - 1, b, np.uint64))) for b in (BASE, INVERSE))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * MIXERS[0]
    x = (x ^ x >> np.uint64(29)) * MIXERS[1]
    return x ^ x >> np.uint64(32)


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of five words; a shorter text is one run, one without words has none."""
    lower = text.decode("utf-8", "replace").lower()
    if not lower.isascii():
        for mark in WIDE_MARKS.intersection(set(lower)):
            lower = lower.replace(mark, " ")
    b = np.frombuffer(lower.encode("utf-8", "replace").translate(WORD_BYTES), np.uint8)
    inside = b != 32
    if not inside.any():
        return np.zeros(0, np.uint64)
    starts = np.flatnonzero(inside & np.append(True, ~inside[:-1]))
    up, down = powers(max(16, int(len(b)).bit_length()))
    sums = np.add.reduceat(np.where(inside, b, 0).astype(np.uint64) * up[:len(b)], starts)
    words = mixed(sums * down[starts])
    n = min(WORDS, len(words))
    runs = sum((words[i:len(words) - n + 1 + i] * MIXERS[2 + i] for i in range(n)), np.uint64(n))
    return np.unique(mixed(runs))


def minhashes(items: np.ndarray, values: int) -> np.ndarray:
    """The least of each of ``values`` random orders over the items."""
    short, best = (items >> np.uint64(32)).astype(np.uint32), np.full(values, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 512):
        part = short[start:start + 512]
        np.minimum(best, (SLOPES[:values, None] * part + SHIFTS[:values, None]).min(1), out=best)
    return best


def least_matches(threshold: float) -> list[int]:
    """For each number of compared values, the fewest matches at which a pair stays.

    With every similarity equally likely beforehand, the chance that a pair
    with m matches in n reaches the threshold is the chance of at most m
    successes in n + 1 trials at that rate.
    """
    needed = []
    for n in range(STEP, COMPARED + 1, STEP):
        chance, m = 0.0, -1
        while chance < TOLERANCE:
            m += 1
            chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of ``left`` the rows of ``right`` that are similar to it; within one block each pair once."""
    values = np.array([minhashes(s, COMPARED) for s in sets])
    needed = least_matches(threshold)
    sizes = np.array([len(s) for s in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    items = np.split(numbers, np.cumsum(sizes)[:-1])
    marked = np.zeros(int(numbers.max()) + 1, np.uint8)
    same_block = left is right
    for at, i in enumerate(left.tolist()):
        others = right[at + 1:] if same_block else right
        matches = np.zeros(len(others), np.int64)
        for step, least in enumerate(needed):
            span = slice(step * STEP, (step + 1) * STEP)
            matches += (values[others, span] == values[i, span]).sum(1)
            stays = matches >= least
            if not stays.all():
                others, matches = others[stays], matches[stays]
            if not len(others):
                break
        if len(others):
            marked[items[i]] = 1
            own = [items[j] for j in others.tolist()]
            shared = np.add.reduceat(marked[np.concatenate(own)], np.cumsum([0] + [len(o) for o in own[:-1]]), dtype=np.int64)
            marked[items[i]] = 0
            others = others[shared * (1 + threshold) >= threshold * (sizes[i] + sizes[others]) - 1e-9]
        if len(others):
            yield i, others


def classes(documents: DataFrame) -> DataFrame:
    """``doc_id, copy_of, copies, bands``: the smallest id with the same 5-grams, how many share them, and band keys.

    Texts without words and rows with a null id are left out.
    """
    @F.arrow_udf("struct<one:bigint,two:bigint,bands:array<bigint>>")
    def described(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("one", pa.int64()), ("two", pa.int64()), ("bands", pa.list_(pa.int64()))])
        found = []
        for text in texts.cast(pa.binary()):
            items = shingles(text.as_py() or b"")
            if not len(items):
                found.append(None)
                continue
            values = minhashes(items, BANDS * BAND_VALUES).reshape(BANDS, BAND_VALUES).astype(np.uint64)
            bands = mixed((values * MIXERS[2:2 + BAND_VALUES]).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * MIXERS[10])
            one, two = (s.view(np.int64) for s in (items.sum(), mixed(items + MIXERS[11]).sum()))
            found.append({"one": int(one), "two": int(two), "bands": bands.view(np.int64)})
        return pa.array(found, kind)

    own = checkpoint(documents.filter("doc_id is not null").select("doc_id", described("text").alias("d")).filter("d is not null")
                     .select("doc_id", "d.*"))
    first = own.groupBy("one", "two").agg(F.min("doc_id").alias("copy_of"), F.countDistinct("doc_id").alias("copies"))
    return own.join(first, ["one", "two"]).select("doc_id", "copy_of", "copies", "bands")


def groups_to_compare(first: DataFrame) -> DataFrame:
    """``doc_id, group, place``: the groups in which each of the distinct texts is compared with others.

    Texts connected by shared bands are one group, named by its smallest id, with
    ``place`` -1, unless its bands together make fewer rows to compare. Then each
    band shared by two texts or more is a group, and ``place`` is the band's number.
    """
    keys = first.select(F.col("doc_id").alias("a"), F.explode("bands").alias("band"))
    shared = checkpoint(keys.groupBy("band").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("size")).filter("size > 1"))
    near = checkpoint(connected_components(keys.join(shared, "band").select("a", "b")))
    whole = near.groupBy("component").agg(F.count(F.lit(1)).alias("size")).select("component", rows_spread(F.col("size")).alias("whole"))
    by_band = (shared.join(near, F.col("b") == F.col("node")).groupBy("component")
               .agg(F.sum(rows_spread(F.col("size"))).alias("by_band")))
    loose = whole.join(by_band, "component").filter("by_band < whole").select("component")
    together = near.join(loose, "component", "left_anti").select(F.col("node").alias("doc_id"), F.col("component").alias("group"), F.lit(-1).alias("place"))
    apart = (first.join(near.join(loose, "component", "left_semi").select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
             .select("doc_id", F.posexplode("bands").alias("place", "group")).join(shared.select(F.col("band").alias("group")), "group", "left_semi"))
    return together.unionByName(apart)


def near_duplicate_groups(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, n_links, class_id, kept`` for every distinct non-null document id.

    ``n_links`` counts the other documents with a similarity of at least
    ``threshold``, copies included. ``class_id`` is the smallest id reachable
    over such links, the document's own if it has none, as for null texts and
    texts without words. ``kept`` marks the one document of each class to keep.
    Rows that repeat an id count as one document.
    """
    found = checkpoint(classes(documents))
    first = found.filter("doc_id = copy_of").dropDuplicates(["doc_id"])
    members = spread(groups_to_compare(first), ["group", "place"], "doc_id")
    described = first.join(members, "doc_id").select("doc_id", "copies", "group", "place", "block", "low", "high", F.when(
        F.col("place") > 0, F.slice("bands", F.lit(1), F.col("place"))).alias("earlier"))
    texts = documents.select("doc_id", "text").join(described.hint("shuffle_hash"), "doc_id")

    def compare(rows: pa.Table) -> pa.RecordBatch | None:
        if rows.num_rows < 2:
            return None
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        rows = rows.take(np.unique(rows.column("doc_id").to_numpy(), return_index=True)[1])
        ids, copies, block = (rows.column(c).to_numpy() for c in ("doc_id", "copies", "block"))
        sets = [shingles(t.as_py() or b"") for t in rows.column("text").cast(pa.binary())]
        low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
        left = np.flatnonzero(block == low)
        place = rows.column("place")[0].as_py()
        earlier = rows.column("earlier").combine_chunks().flatten().to_numpy().reshape(len(ids), -1) if place > 0 else None
        links, groups = np.zeros(len(ids), np.int64), LocalGroups(len(ids))
        for i, others in similar_pairs(sets, left, left if low == high else np.flatnonzero(block == high), threshold):
            if earlier is not None:  # pairs that share an earlier band are counted there
                others = others[(earlier[others] != earlier[i]).all(1)]
            links[i] += copies[others].sum()
            links[others] += copies[i]
            groups.join(np.append(others, i))
        linked = links > 0
        return pa.record_batch([ids[linked], ids[groups.label[linked]], links[linked]], names=["a", "b", "links"])

    pairs = checkpoint(map_pairs_of_blocks(texts, ["group", "place"], compare, "a bigint, b bigint, links bigint"))
    groups = connected_components(pairs.select("a", "b"))
    links = pairs.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    linked = groups.join(links, "node", "left").withColumnRenamed("node", "copy_of")
    grouped = (found.select("doc_id", "copy_of", "copies").join(linked, "copy_of", "left")
               .select("doc_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                       F.coalesce("component", "copy_of").alias("component")))
    return (documents.select("doc_id").filter("doc_id is not null").join(grouped, "doc_id", "left").groupBy("doc_id")
            .agg(F.coalesce(F.max("links"), F.lit(0)).alias("n_links"), F.coalesce(F.min("component"), "doc_id").alias("class_id"))
            .withColumn("kept", F.col("class_id") == F.col("doc_id")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents at a similarity of 0.8 over word 5-grams."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
