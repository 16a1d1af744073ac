"""Alert events rendered as they stream in, each event once.

Repeats are dropped by the stream itself (``dropDuplicates`` on event_id),
whose state store remembers every id seen: a micro-batch only looks up its
own ids, so the work per batch does not grow with the stream's history.
No watermark bounds that state, because a copy of an event may arrive at
any time; a state store provider that keeps state on disk (RocksDB, set by
``build_session``) holds it. Each batch renders its new events and writes
them into its own ``batch_id`` partition; a replayed batch reuses the
state of its start and rewrites the same partition. The output table
therefore holds every event exactly once, whatever the arrival order,
repeats or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.plans import alerts
from payledger.sinks import store

OUTPUT_COLUMNS = ("event_id", "code", "subject", "body", "ok")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, templates: DataFrame,
                  target: str, catalogue: DataFrame | None = None) -> None:
    rendered = alerts.render(batch, templates, catalogue).select(*OUTPUT_COLUMNS)
    (rendered.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))


def render_stream(spark: SparkSession, events_path: str, templates: DataFrame, target: str,
                  checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    schema = spark.read.parquet(events_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(events_path).select("event_id", "raised_at", "code", "params")
    # The catalogue's size is checked once, not in every micro-batch.
    catalogue = alerts.message_catalogue(templates)
    query = (events.dropDuplicates(["event_id"]).writeStream
             .foreachBatch(lambda df, bid: process_batch(spark, df, bid, templates, target, catalogue))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    rendered = alerts.render(spark.createDataFrame([], schema), templates).select(*OUTPUT_COLUMNS)
    return store.read_batches(spark, target, rendered.schema).select(*OUTPUT_COLUMNS)  # without events there is no file


def stream_render_alerts(spark: SparkSession, root: str) -> DataFrame:
    from payledger.plans.ledger_load import store_root
    from payledger.sources.tables import read_table, stream_path

    target = f"{store_root(spark, root)}/stream_alerts"
    return render_stream(spark, stream_path(root, "alert_events"), read_table(spark, root, "alert_templates"),
                         f"{target}/rendered", f"{target}/_checkpoint")
