"""Incremental wage load: stored pages streamed into the main ledger.

Each micro-batch (``foreachBatch``) parses only the status pages that arrived in
it, once. It adds to the tables of the main ledger, which batch loads fill too:

* ``transactions``: its payment rows that aren't stored yet;
* ``banks``, ``wage_lists``, ``accounts``: the first row of each new key;

and keeps its own record in partitions of its ``batch_id``:

* ``stream/fetches``: (url, page_id, fetched_at) of every status page of a wanted
  order, whether or not it yields rows;
* ``stream/rows``: the cleaned ledger rows of those fetches;
* ``stream/overviews``: the order type that each of those pages states;
* ``stream/done``: the orders with loaded rows, written after the ledger rows.

Nothing that earlier batches wrote is written again, so a run costs as much as its
new pages; a replayed batch replaces exactly what it wrote before. The ledger as it
stands is the rows of the current fetch of each url (latest fetched_at, ties to the
larger page_id) over everything recorded, which is why a late row with an older
fetched_at never replaces a newer fetch. The queue advances last, as a new version.
The stream's checkpoint makes a restart resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.operators import queue as queue_ops
from payledger.operators.pages import is_status
from payledger.plans import ledger_load, wage
from payledger.sinks import store

PAGE_SCHEMA = "page_id long, url string, html string, fetched_at timestamp, server string"


class PageIngest:
    """The stream's side of one ledger under ``target``, for the orders pending in ``queue``."""

    def __init__(self, spark: SparkSession, queue: DataFrame, target: str):
        self.spark, self.queue, self.target = spark, queue, target
        self.wanted = wage.detail_urls(queue).select("url")
        # Batches may all have been empty, so schemas don't come from files.
        empty = wage.wage_payments(wage.parsed_status(spark.createDataFrame([], PAGE_SCHEMA)))
        self.schemas = {"fetches": spark.createDataFrame([], "url string, page_id long, fetched_at timestamp").schema,
                        "rows": empty.rows.schema, "overviews": empty.overview.schema,
                        "done": spark.createDataFrame([], "fto_no string").schema}
        self.batches = 0

    def recorded(self, name: str) -> DataFrame:
        return store.read_batches(self.spark, f"{self.target}/stream/{name}", self.schemas[name])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        status = batch.where(is_status(F.col("url"))).join(self.wanted, "url", "left_semi")
        status = status.dropDuplicates(["page_id"]).select("page_id", "url", "html", "fetched_at", "server")
        parsed = store.checkpoint(wage.parsed_status(status))
        load, name = wage.wage_payments(parsed), f"stream-{batch_id}"
        for table, rows in (("fetches", parsed.select("url", "page_id", "fetched_at")), ("overviews", load.overview), ("rows", load.rows)):
            store.write_batch(rows, f"{self.target}/stream/{table}", name)
        rows = store.read_batches(self.spark, f"{self.target}/stream/rows/batch_id={name}", self.schemas["rows"])
        store.run_together(ledger_load.table_steps(rows, self.target, name))
        # The queue advances from this batch alone, after its ledger rows are written.
        store.write_batch(load.rows.select("fto_no").distinct(), f"{self.target}/stream/done", name)
        self.batches += 1

    def current_ledger(self) -> DataFrame:
        """Ledger rows of the current fetch of every url recorded so far."""
        winners = self.recorded("fetches").groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
        first = self.recorded("rows").dropDuplicates(["page_id", "row_idx"])
        return first.join(winners, ["url", "page_id"], "left_semi")

    def current_queue(self) -> DataFrame:
        """The queue as the last run left it, with the types and loaded orders of every batch recorded so far."""
        last = ledger_load.queue_to_run(self.spark, self.queue, self.target)
        typed = queue_ops.update_fto_type(last, self.recorded("overviews"))
        return queue_ops.mark_done(typed, self.recorded("done"))


def ingest_pages(spark: SparkSession, pages_path: str, queue: DataFrame, target: str,
                 checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the incremental load over every page file available now; return the ledger."""
    reader = spark.readStream.schema(spark.read.parquet(pages_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    ingest = PageIngest(spark, queue, target)
    query = (reader.parquet(pages_path).writeStream.foreachBatch(ingest.process_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if ingest.batches:
        store.write_version(ingest.current_queue(), f"{target}/queue")
    return wage.ledger_columns(ingest.current_ledger())


def ingest_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored page table into the main ledger (checkpointed, restartable)."""
    from payledger.sources.tables import queue as read_queue, stream_path

    target = ledger_load.store_root(spark, root)
    return ingest_pages(spark, stream_path(root, "fto_pages"), read_queue(spark, root), target, f"{target}/stream/_checkpoint")
