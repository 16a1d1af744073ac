"""Groups of linked rows: comparing members block by block, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.sinks.store import checkpoint

BLOCK_ROWS = 512


def rows_spread(size: Column) -> Column:
    """How many rows ``spread`` makes of a group of this size."""
    return size * F.ceil(size / BLOCK_ROWS)


def spread(members: DataFrame, group: list[str], member: str) -> DataFrame:
    """Deal each group's members into blocks, and give every pair of blocks a copy of both.

    Adds ``block`` (the member's own), ``low`` and ``high`` (the pair). A
    group of any size is compared in tasks of at most about twice
    ``BLOCK_ROWS`` rows; no member is left out.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    return (members.join(sizes.filter("blocks > 1"), group, "left").fillna(1, ["blocks"]).withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks"))


def map_pairs_of_blocks(rows: DataFrame, group: list[str], compare: Callable[[pa.Table], pa.RecordBatch | None],
                        schema: str) -> DataFrame:
    """Call ``compare`` with the rows of each pair of blocks of each group."""
    keys = [*group, "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def finished() -> Iterator[pa.RecordBatch]:
            found = compare(pa.Table.from_batches(held))
            if found is not None and found.num_rows:
                yield found

        last = None
        for batch in batches:
            values = list(zip(*(batch.column(k).to_pylist() for k in keys)))
            start = 0
            for i, value in enumerate(values):
                if value != last:
                    if i > start:
                        held.append(batch.slice(start, i - start))
                    if held:
                        yield from finished()
                    held, start, last = [], i, value
            if len(values) > start:
                held.append(batch.slice(start))
        if held:
            yield from finished()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


class LocalGroups:
    """Connected groups among the rows of one task, named by their smallest row number."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, rows: np.ndarray) -> None:
        own = np.unique(self.label[rows])
        if len(own) > 1:
            self.label[np.isin(self.label, own[1:])] = own[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the component is its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours
    are tied to its smallest neighbour, then its smaller ones are. Groups of
    any shape shrink to stars in a logarithmic number of rounds; each round is
    checkpointed, and neither edges nor components reach the driver.
    """
    edges = checkpoint(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("e"))
            .select("e.*").filter("a > b").distinct())
        edges = checkpoint(small)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = now
