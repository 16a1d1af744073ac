"""Top-k per group without sending a whole group to one task.

A rank window partitioned by the group key puts every row of a group in
one task, which fails when one group holds a large share of the data. Here
rows are first ranked inside (group, salt) buckets, where the salt comes
from a hash of the row's own key; only rows ranked within k in their
bucket can be within k in their group, so the exact group rank is then
computed over those few candidates.

Exactness: a row whose group rank is r <= k has fewer than k larger rows
in its group, hence in its bucket, so it is a candidate; every row larger
than it also has rank < r and is a candidate too, so counting larger rows
among candidates gives its exact rank. A row whose group rank exceeds k
has at least k larger candidates, so its candidate rank exceeds k as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def top_k_rank(df: DataFrame, group: str, key: str, value: str, k: int,
               salts: int = DEFAULT_SALTS) -> DataFrame:
    """Rows whose rank within ``group`` by ``value`` (descending, NULL last) is at most ``k``.

    rank is 1 + the number of rows of the group with a larger value, so
    ties share a rank and a group may give more than ``k`` rows.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(key)), F.lit(salts)))
    local = Window.partitionBy(group, "_salt").orderBy(F.col(value).desc_nulls_last())
    candidates = salted.withColumn("_r", F.rank().over(local)).where(F.col("_r") <= k)
    exact = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_last())
    ranked = candidates.withColumn("rank", F.rank().over(exact).cast("int"))
    return ranked.where(F.col("rank") <= k).drop("_salt", "_r")
