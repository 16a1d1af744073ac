"""The work queue of payment orders: (fto_no, done, fto_type).

``done`` is 0 while an order still has to be fetched, 1 once loaded, and
NULL when unknown. Queue rows are never dropped or merged here; every
function returns one row per input queue row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUEUE_COLUMNS = ("fto_no", "done", "fto_type")


def latest_type(overview: DataFrame) -> DataFrame:
    """Order type from the latest parsed overview of each order number."""
    return overview.groupBy("fto_no").agg(
        F.max_by("fto_type", F.struct("fetched_at", "page_id")).alias("_new_type"))


def update_fto_type(queue: DataFrame, overview: DataFrame) -> DataFrame:
    """Set each queued order's type from its latest overview; others unchanged."""
    latest = latest_type(overview).withColumn("_hit", F.lit(True))
    out = queue.join(latest, "fto_no", "left")
    return out.select(
        "fto_no", "done",
        F.when(F.col("_hit"), F.col("_new_type")).otherwise(F.col("fto_type")).alias("fto_type"))


def mark_done(queue: DataFrame, loaded: DataFrame) -> DataFrame:
    """done = 1 for orders with a loaded payment or of type exactly Material.

    ``loaded`` holds the fto_no of loaded payment rows; matching is exact.
    Other rows keep their done value, NULL included. Idempotent.
    """
    hits = loaded.select("fto_no").distinct().withColumn("_loaded", F.lit(True))
    out = queue.join(hits, "fto_no", "left")
    done = (F.when(F.col("_loaded") | F.col("fto_type").eqNullSafe("Material"), F.lit(1))
            .otherwise(F.col("done")).cast("int"))
    return out.select("fto_no", done.alias("done"), "fto_type")


def enqueue(queue: DataFrame, found: DataFrame) -> DataFrame:
    """Existing rows unchanged plus (fto_no, 0, NULL) for each new number.

    A number is new when it equals no stored fto_no exactly; running it
    again with the result as the queue adds nothing.
    """
    new = (found.select("fto_no").where(F.col("fto_no").isNotNull()).distinct()
           .join(queue.select("fto_no"), "fto_no", "left_anti"))
    added = new.select("fto_no", F.lit(0).alias("done"), F.lit(None).cast("string").alias("fto_type"))
    return queue.select(*QUEUE_COLUMNS).unionByName(added)


def progress(queue: DataFrame) -> DataFrame:
    """Total, done, pending and unknown orders (distinct fto_no) and the share done."""
    per = queue.groupBy("fto_no").agg(
        F.max(F.when(F.col("done") == 1, 1).otherwise(0)).alias("d"),
        F.max(F.when(F.col("done") == 0, 1).otherwise(0)).alias("p"))
    status = F.when(F.col("d") == 1, "done").when(F.col("p") == 1, "pending").otherwise("unknown")
    agg = per.select(status.alias("s")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("s") == "done").alias("done"),
        F.count_if(F.col("s") == "pending").alias("pending"),
        F.count_if(F.col("s") == "unknown").alias("unknown"))
    return agg.select("total", "done", "pending", "unknown",
                      F.try_divide(F.col("done").cast("double"), F.col("total")).alias("share_done"))


# Reference SQL (DuckDB) for queue progress.
QUEUE_PROGRESS_SQL = """
WITH per AS (
  SELECT fto_no, coalesce(bool_or(done = 1), false) AS d, coalesce(bool_or(done = 0), false) AS p
  FROM fto_queue GROUP BY fto_no)
SELECT count(*) AS total,
       count(*) FILTER (WHERE d) AS done,
       count(*) FILTER (WHERE NOT d AND p) AS pending,
       count(*) FILTER (WHERE NOT d AND NOT p) AS unknown,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE d))::DOUBLE / count(*) END AS share_done
FROM per
"""
