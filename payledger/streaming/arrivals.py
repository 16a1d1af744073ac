"""Stored pages per fetch day, counted as the page table streams in.

Distinct counts cannot be kept exactly in a streaming aggregate, and a
watermark would drop pages that arrive days late. Each micro-batch
therefore records its compact (fetch_day, page_id, url) keys in its own
``batch_id`` partition (a replayed batch rewrites the same keys), and the
per-day figures are an aggregate over all recorded keys: a late page
counts in its own fetch day, and nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.functions.time import utc_date
from payledger.sinks import store


def process_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    keys = batch.select(utc_date(batch, "fetched_at").alias("fetch_day"), "page_id", "url").distinct()
    (keys.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))


def daily_counts(keys: DataFrame) -> DataFrame:
    return keys.groupBy("fetch_day").agg(
        F.count_distinct("page_id").alias("pages"), F.count_distinct("url").alias("urls"))


def arrivals_stream(spark: SparkSession, pages_path: str, target: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    schema = spark.read.parquet(pages_path).select("page_id", "url", "fetched_at").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(pages_path).writeStream
             .foreachBatch(lambda df, bid: process_batch(df, bid, target))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    keys = T.StructType([T.StructField("fetch_day", T.DateType()), schema["page_id"], schema["url"]])
    return daily_counts(store.read_batches(spark, target, keys))  # without pages there is no file to take a schema from


def stream_page_arrivals(spark: SparkSession, root: str) -> DataFrame:
    from payledger.plans.ledger_load import store_root
    from payledger.sources.tables import stream_path

    target = f"{store_root(spark, root)}/stream_arrivals"
    return arrivals_stream(spark, stream_path(root, "fto_pages"), f"{target}/keys", f"{target}/_checkpoint")


# Reference SQL (DuckDB) for the final per-day figures.
PAGE_ARRIVALS_SQL = """
SELECT timezone('UTC', fetched_at)::DATE AS fetch_day, count(DISTINCT page_id) AS pages, count(DISTINCT url) AS urls
FROM fto_pages GROUP BY 1
"""
