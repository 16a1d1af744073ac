"""Placement of rows on shards through a shared lookup table.

Each shard lists the slots of a prime-sized table in an order of its own, and
the shards take turns claiming their next free slot. Shares differ by at most
one slot, and when a shard comes or goes most slots keep their shard. A row's
key is hashed to a slot; the table is small and fixed in size, so it is
broadcast and a placement is one lookup.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.sources.tables import read_table

TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the number of its shard in ``shards``; ``size`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) >= size:
        raise ValueError("shards must be distinct, at least one, and fewer than the table's slots")
    start = [zlib.crc32(f"start {s}".encode()) % size for s in shards]
    step = [zlib.crc32(f"step {s}".encode()) % (size - 1) + 1 for s in shards]
    table, free, turn = [-1] * size, size, 0
    while free:
        slot = start[turn]
        while table[slot] >= 0:
            slot = (slot + step[turn]) % size
        table[slot] = turn
        start[turn] = (slot + step[turn]) % size
        free -= 1
        turn = (turn + 1) % len(shards)
    return table


def place(rows: DataFrame, key: str, shards: list[str]) -> DataFrame:
    """Add the columns ``slot`` and ``shard`` to every row, replacing columns of these names.

    Rows with equal keys share a shard; all null keys count as equal.
    """
    kept = rows.drop(*({"slot", "shard"} - {key}))
    table = rows.sparkSession.createDataFrame([(i, shards[s]) for i, s in enumerate(lookup_table(shards))], "slot int, shard string")
    hashed = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(TABLE_SIZE)).cast("int")
    return kept.withColumn("slot", hashed).join(F.broadcast(table), "slot")


def document_shards(spark: SparkSession, root: str, shards: int = 64) -> DataFrame:
    """The shard of every document: ``doc_id, slot, shard``."""
    names = [f"shard-{i:05d}" for i in range(shards)]
    return place(read_table(spark, root, "documents").select("doc_id"), "doc_id", names).select("doc_id", "slot", "shard")
