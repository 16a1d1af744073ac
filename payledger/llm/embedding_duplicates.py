"""Near-duplicate vectors found by the reference points they are nearest to.

Pivots are vectors of a bounded sample that lie well apart. Each vector is
described by the first of all pivots in order of nearness. Vectors that share at
least two of these are compared by their exact cosine. The inverted lists are
kept for every two pivots rather than for each one, so that no list holds all
vectors near a common pivot. Nearly equal vectors have nearly the same nearest
pivots, so few links are missed. Pivots much closer to each other than those
vectors are to them would swap places at random, which is why they lie apart and
why their number doesn't grow with the table.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.links import LocalGroups, connected_components, map_pairs_of_blocks, spread
from payledger.sinks.store import checkpoint
from payledger.sources.tables import read_table

#: Vectors that pivots are chosen from, the most pivots, and the cosine that two of them stay below.
SAMPLE, MOST_PIVOTS, APART = 4096, 256, 0.7
#: How many nearest pivots describe a vector, and how many of them two vectors have to share to be compared.
NEAREST, SHARED = 5, 2


def rows_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of equal length as a matrix in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # squares of very large or small numbers stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def distant(x: np.ndarray) -> np.ndarray:
    """Rows of ``x`` (unit vectors), in their order, that aren't close to an earlier chosen one."""
    chosen = []
    while len(x) and len(chosen) < MOST_PIVOTS:
        chosen.append(x[0])
        x = x[x @ x[0] < APART]
    return np.array(chosen)


def lists_of(nearest: np.ndarray) -> np.ndarray:
    """The inverted lists that each row of pivot numbers, in ascending order, belongs to: one for every ``SHARED`` of them."""
    places = np.array(list(combinations(range(nearest.shape[1]), min(SHARED, nearest.shape[1]))))
    return nearest[:, places] @ MOST_PIVOTS ** np.arange(places.shape[1])[::-1]


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors with an id, a label, and finite components that aren't all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"  # half the size to move, as exact
    return (vectors.select("vec_id", "label", F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
            .filter("vec_id is not null and label is not null and embedding is not null")
            .filter(finite & F.exists("embedding", lambda x: x != 0)))


def linked_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every distinct non-null vector id.

    Vectors are linked if their labels are equal and their cosine is at least
    ``threshold``. Vectors that are null, zero, without a label or with null or
    non-finite components link with nothing, and neither do vectors of
    different lengths. Equal vectors are compared once and counted in full.
    """
    spark = vectors.sparkSession
    own = usable(vectors)
    copies = checkpoint(own.groupBy("label", "embedding").agg(F.min("vec_id").alias("copy_of"), F.countDistinct("vec_id").alias("copies")))
    sample = copies.select("embedding", F.xxhash64("copy_of").alias("order")).orderBy("order").limit(SAMPLE).collect()
    pivots = {}  # by vector length
    for row in sample:
        pivots.setdefault(len(row["embedding"]), []).append(row["embedding"])
    shared = spark.sparkContext.broadcast({size: distant(unit(np.array(p))) for size, p in pivots.items()})

    @F.arrow_udf("struct<pivots:array<int>,lists:array<int>>")
    def described(batch: pa.Array) -> pa.Array:
        sizes = batch.value_lengths().to_numpy(zero_copy_only=False)
        found = np.empty(len(batch), object)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            nearest = np.zeros((len(at), 1), int)  # a length that no pivot has: one list for all
            if size in shared.value:
                likeness = unit(rows_of(batch.take(pa.array(at)))) @ shared.value[size].T
                nearest = np.sort(np.argsort(-likeness, axis=1, kind="stable")[:, :NEAREST], axis=1)
            found[at] = [{"pivots": p, "lists": l} for p, l in zip(nearest.tolist(), lists_of(nearest).tolist())]
        return pa.array(found.tolist(), pa.struct([("pivots", pa.list_(pa.int32())), ("lists", pa.list_(pa.int32()))]))

    entries = (copies.withColumn("size", F.size("embedding")).withColumn("d", described("embedding"))
               .select("label", "size", "copy_of", "copies", "embedding", "d.pivots", F.explode("d.lists").alias("list")))
    lists = spread(entries, ["label", "size", "list"], "copy_of")

    def compare(rows: pa.Table) -> pa.RecordBatch | None:
        if rows.num_rows < 2:
            return None
        rows = rows.sort_by("copy_of")
        ids, copies, block = (rows.column(c).to_numpy() for c in ("copy_of", "copies", "block"))
        x = unit(rows_of(rows.column("embedding")))
        near = rows_of(rows.column("pivots")).astype(int)
        last = rows.column("list")[0].as_py() % MOST_PIVOTS
        member = np.zeros((len(ids), MOST_PIVOTS), np.float32)
        member[np.arange(len(ids))[:, None], near] = 1
        member = member[:, :last + 1]
        low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        together = member[a] @ member[b].T == min(SHARED, near.shape[1])  # only in the first list that both are in
        if low == high:
            together = np.triu(together, 1)
        i, j = np.nonzero(together)
        i, j = a[i], b[j]
        close = np.concatenate([np.einsum("ij,ij->i", x[i[s:s + 50_000]], x[j[s:s + 50_000]]) for s in range(0, len(i), 50_000)] or [[]]) >= threshold
        i, j = i[close], j[close]
        links, groups = np.zeros(len(ids), np.int64), LocalGroups(len(ids))
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        for first in np.unique(i):
            groups.join(np.append(j[i == first], first))
        linked = links > 0
        return pa.record_batch([ids[linked], ids[groups.label[linked]], links[linked]], names=["a", "b", "links"])

    pairs = checkpoint(map_pairs_of_blocks(lists, ["label", "size", "list"], compare, "a bigint, b bigint, links bigint"))
    links = pairs.groupBy(F.col("a").alias("copy_of")).agg(F.sum("links").alias("links"))
    groups = connected_components(pairs.select("a", "b")).withColumnRenamed("node", "copy_of")
    grouped = (own.join(copies, ["label", "embedding"]).select("vec_id", "copy_of", "copies").join(links, "copy_of", "left")
               .join(groups, "copy_of", "left")
               .select("vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "copy_of").alias("component")))
    return (vectors.select("vec_id").filter("vec_id is not null").join(grouped, "vec_id", "left").groupBy("vec_id")
            .agg(F.coalesce(F.max("links"), F.lit(0)).alias("n_links"), F.coalesce(F.min("component"), "vec_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("vec_id")))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.98 and the same label."""
    return linked_vectors(read_table(spark, root, "embeddings"))
