"""Work-queue jobs: order types, completion, new orders and progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions.parse import capture, dmy_date
from payledger.operators import queue as queue_ops
from payledger.operators.pages import is_status
from payledger.plans import discovery, wage
from payledger.sinks import store
from payledger.sources.tables import pages as read_pages, queue as read_queue, read_table

OVERVIEW_SCHEMA = "page_id long, url string, fetched_at timestamp, fto_no string, fto_type string, overview_reason string"


def current_overviews(pages: DataFrame) -> DataFrame:
    """Parsed overviews (page_id, url, fetched_at, fto_no, fto_type) of current status pages."""
    return wage.wage_payments(wage.parsed_status(wage.current_status_pages(pages))).overview


def recorded_overviews(pages: DataFrame, table: str) -> DataFrame:
    """The same overviews, of which ``table`` keeps those read before: a run parses only pages that are new since.

    Pages whose overview can't be read are recorded too, so they aren't tried again.
    """
    light = pages.where(is_status(F.col("url"))).select("url", "page_id", "fetched_at")
    current = store.checkpoint(light.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")))
    schema = pages.sparkSession.createDataFrame([], OVERVIEW_SCHEMA).schema
    known = store.read_batches(pages.sparkSession, table, schema)
    parsed = wage.parsed_status(wage.pages_of(pages, current.join(known.select("page_id"), "page_id", "left_anti")))
    store.append_new(store.checkpoint(parsed.select("page_id", "url", "fetched_at", F.col("ov_fto_no").alias("fto_no"),
                                                    F.col("ov_fto_type").alias("fto_type"), "overview_reason")), table, ["page_id"])
    readable = store.read_batches(pages.sparkSession, table, schema).where("overview_reason is null")
    return readable.join(current, "page_id", "left_semi").select("page_id", "url", "fetched_at", "fto_no", "fto_type")


def update_fto_type_job(spark, root) -> DataFrame:
    """Each queue row with its type from the latest overview naming the order."""
    pages, queue = read_pages(spark, root), read_queue(spark, root)
    return queue_ops.update_fto_type(queue, current_overviews(pages))


def mark_done_job(spark, root) -> DataFrame:
    """Queue rows advanced after a wage load: loaded or Material orders are done.

    Types come from all current status pages and payments from the pending
    orders' pages among them, so one parse serves both.
    """
    pages, queue = read_pages(spark, root), read_queue(spark, root)
    parsed = store.checkpoint(wage.parsed_status(wage.current_status_pages(pages)))
    typed = queue_ops.update_fto_type(queue, wage.wage_payments(parsed).overview)
    pending = parsed.join(wage.detail_urls(queue).select("url"), "url", "left_semi")
    return queue_ops.mark_done(typed, wage.wage_payments(pending).rows)


def enqueue_new_ftos_job(spark, root) -> DataFrame:
    """The queue plus a pending row for each newly listed order number."""
    pages, queue = read_pages(spark, root), read_queue(spark, root)
    found = discovery.kept_index(pages, discovery.stages_table(spark, root)).select("fto_no")
    return queue_ops.enqueue(queue, found)


def queue_progress_job(spark, root) -> DataFrame:
    return queue_ops.progress(read_queue(spark, root))


def join_queue_transactions_job(spark, root) -> DataFrame:
    """Each loaded wage transaction with its queue state (left join on fto_no)."""
    pages, queue = read_pages(spark, root), read_queue(spark, root)
    rows = wage.load_pending_wages(queue, pages).rows.select("page_id", "row_idx", "fto_no")
    return rows.join(queue.select("fto_no", "done", "fto_type"), "fto_no", "left").select(
        "page_id", F.col("row_idx").cast("int").alias("row_idx"), "fto_no", "done", "fto_type")


def signing_delays(with_overview: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per block, the mean days from first to second signature and from there to the bank's credit.

    Orders come from the overviews of status pages and belong to the block in
    their url. Dates that don't read as day/month/year count as missing; an order
    with a first but no second signature is waiting.
    """
    first, second, credited = (dmy_date(f"ov_{c}") for c in ("acc_signed_dt", "po_signed_dt", "cr_processed_dt"))
    orders = with_overview.where(F.col("overview_reason").isNull()).select(
        capture("url", r"fto_no=CH(\d{7})").alias("block_code"), first.alias("first"), second.alias("second"), credited.alias("credited"))
    to_second, to_credit = F.datediff("second", "first"), F.datediff("credited", "second")
    waits = F.col("first").isNotNull() & F.col("second").isNull()
    out = orders.where(F.col("block_code").isNotNull()).groupBy("block_code").agg(
        F.count(F.lit(1)).alias("orders"), F.count(to_second).alias("second_signed"), F.avg(to_second).alias("days_to_second"),
        F.count(to_credit).alias("credited"), F.avg(to_credit).alias("days_to_credit"),
        F.count_if(waits).alias("waiting"), F.min(F.when(waits, F.col("first"))).alias("oldest_waiting"))
    return out.join(blocks.select("block_code", "block_name"), "block_code", "left").select("block_code", "block_name", *out.columns[1:])


def signing_delays_job(spark, root) -> DataFrame:
    parsed = wage.parsed_status(wage.current_status_pages(read_pages(spark, root)))
    return signing_delays(parsed, read_table(spark, root, "block_directory"))


def queue_after_run(queue: DataFrame, loaded: DataFrame, overview: DataFrame) -> DataFrame:
    """One row per distinct stored fto_no after a load.

    done is 1 when any stored row was done, the order has a loaded payment,
    or its latest overview type is exactly Material; otherwise the stored
    value (0 before NULL). fto_type is the latest overview's type, else the
    stored non-NULL type.
    """
    stored = queue.groupBy("fto_no").agg(
        F.max("done").alias("done"),
        F.max("fto_type").alias("stored_type"))
    latest = queue_ops.latest_type(overview)
    hits = loaded.select("fto_no").distinct().withColumn("_loaded", F.lit(True))
    out = stored.join(latest, "fto_no", "left").join(hits, "fto_no", "left")
    fto_type = F.coalesce(F.col("_new_type"), F.col("stored_type"))
    material = F.col("_new_type").eqNullSafe("Material")
    done = (F.when((F.col("done") == 1) | F.col("_loaded") | material, F.lit(1))
            .otherwise(F.col("done")).cast("int"))
    return out.select("fto_no", done.alias("done"), fto_type.alias("fto_type"))
