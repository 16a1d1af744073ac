"""Runs over stored fetch days: the daily run replayed day by day, its figures, and the stage run that feeds the queue.

A run of one day sees only the pages fetched on that UTC date. Days are
independent until the queue joins them: which orders a day's run still tries
depends on what the days before it finished. So every page is parsed once, all
days together, and the queue's state after each day follows from the first day
on which an order's page finished it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.parse import amount
from payledger.functions.text import strip
from payledger.functions.time import utc_date
from payledger.operators import extract, ledger, queue as queue_ops, validate
from payledger.plans import discovery, ledger_load, tracking, wage
from payledger.sinks import store
from payledger.sources.tables import pages as read_pages, queue as read_queue

# Alert of the message catalogue for a stage at which no order was found.
EMPTY_STAGE_CODE = "2"
# A replayed run's queue is the version numbered by its date and then, in two digits, by the attempt at writing it.
ATTEMPTS = 100
DAY_FIGURES = ("pages", "no_table", "short_overview", "rows_kept", "rows_rejected")


def page_outcomes(with_overview: DataFrame) -> DataFrame:
    """What the wage load makes of each parsed status page.

    Columns: ``page_id, url, fetched_at, reason`` (why its overview is rejected),
    ``fto_type, kept, rejected`` (payment rows that pass validation or not),
    ``undecided`` (kept rows that the bank has neither processed nor rejected) and
    ``undecided_due``, their amount.
    """
    cells = [F.try_element_at(F.col("r.cells"), F.lit(pos)).alias(name) for name, pos in extract.WAGE_CELLS
             if name in ("block_name", "transact_date", "processed_date", "status", "credit_amt_due")]
    rows = with_overview.select("page_id", "url", "fetched_at", "overview_reason", "ov_fto_type",
                                F.explode_outer("wage_table_rows").alias("r"))
    checked = validate.validate_wage(rows.select("*", *cells))
    kept = F.col("r").isNotNull() & F.col("reason").isNull()
    undecided = kept & ~F.coalesce(F.lower(strip("status")).isin("processed", "rejected"), F.lit(False))
    return checked.groupBy("page_id", "url", "fetched_at", F.col("overview_reason"), F.col("ov_fto_type").alias("fto_type")).agg(
        F.count_if(kept).alias("kept"), F.count_if(F.col("r").isNotNull() & F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(undecided).alias("undecided"), F.sum(F.when(undecided, amount("credit_amt_due"))).alias("undecided_due")
    ).withColumnRenamed("overview_reason", "reason")


def wage_load_summary(queue: DataFrame, pages: DataFrame) -> DataFrame:
    """Per fetch day, what a wage load over that day's pages matches, rejects and keeps.

    One row per UTC date of ``fetched_at``, with zeros where no page of a pending
    order was fetched. A day's figures don't depend on pages of other days.
    """
    winners = wage.winning_fetches_by_day(pages, wage.detail_urls(queue))
    found = page_outcomes(wage.parsed_status(wage.pages_of(pages, winners)))
    figures = found.groupBy(utc_date(pages, "fetched_at").alias("run_date")).agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("reason") == "no_table").alias("no_table"),
        F.count_if(F.col("reason") == "short_overview").alias("short_overview"),
        F.sum("kept").alias("rows_kept"), F.sum("rejected").alias("rows_rejected"))
    days = pages.select(utc_date(pages, "fetched_at").alias("run_date")).where("run_date is not null").distinct()
    return days.join(figures, "run_date", "left").select("run_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in DAY_FIGURES])


# ---------------------------------------------------------------------------
# The daily run, replayed
# ---------------------------------------------------------------------------

def replay_days(spark: SparkSession, queue: DataFrame, pages: DataFrame, target: str) -> DataFrame:
    """Run the daily load once for every fetch day, each run starting from the queue that the last one left.

    A run tries the orders still at 0 whose status page was fetched that day. One
    whose page gives a payment row, or is of type exactly Material, is finished
    and not tried again. Returns one row per order: ``done`` after the last run,
    ``tries``, and of the run that finished it ``run_date, page_id, payments``.

    Under ``target`` each run's payments stand in ``transactions`` under its date,
    and its queue is the version numbered by its date. They are written run by run
    in that order: first the payments, then the queue. A run that has left its queue
    is over: replaying it again writes nothing. One that broke off is written again,
    beside the unfinished version, which nobody reads.
    """
    first = queue.groupBy("fto_no").agg(F.max("done").cast("int").alias("done"))
    orders = wage.detail_urls(first)
    winners = wage.winning_fetches_by_day(pages, orders)
    parsed = store.checkpoint(wage.parsed_status(wage.pages_of(pages, winners)))
    tried = page_outcomes(parsed).join(orders, "url").withColumn("run_date", utc_date(pages, "fetched_at"))
    finishes = (F.col("kept") > 0) | F.col("fto_type").eqNullSafe("Material")
    finish = F.min_by(F.struct("run_date", "page_id", F.col("kept").alias("payments")), F.when(finishes, F.col("run_date")))
    # An order is tried at most once a day, so its list of days is short.
    per_order = tried.groupBy("fto_no").agg(finish.alias("f"), F.collect_list("run_date").alias("days"))
    tries = F.size(F.filter("days", lambda d: F.col("f.run_date").isNull() | (d <= F.col("f.run_date"))))
    state = store.checkpoint(first.join(per_order, "fto_no", "left").select(
        "fto_no", F.when(F.col("f").isNotNull(), 1).otherwise(F.col("done")).alias("done"),
        F.coalesce(tries, F.lit(0)).cast("long").alias("tries"), "f.run_date", "f.page_id", "f.payments"))

    over = {str(number // ATTEMPTS) for number in store.versions(spark, f"{target}/queue")}
    dates = pages.select(utc_date(pages, "fetched_at").alias("day")).where("day is not null").distinct().collect()  # a row a day
    days = sorted(row["day"] for row in dates if row["day"].strftime("%Y%m%d") not in over)
    if days:
        write_runs(spark, first, state, wage.wage_payments(parsed).rows, days, target)
    return state


def write_runs(spark: SparkSession, first: DataFrame, state: DataFrame, rows: DataFrame, days: list, target: str) -> None:
    """Write the payments of the given days' runs, one partition a day, and after them each run's queue."""
    facts = next(s for s in ledger.MAIN_TABLES if not s.unique)
    finished = state.where(F.col("run_date").isin(days)).select("page_id", "run_date")
    (rows.select(*facts.keys, *facts.values).join(finished, "page_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(f"{target}/transactions"))
    started = store.checkpoint(first.select("fto_no", F.col("done").alias("was")).join(state.select("fto_no", "run_date"), "fto_no"))

    written = store.list_children(spark, f"{target}/queue")

    def queue_after(day):
        version = f"{day:%Y%m%d}"
        attempt = sum(name.startswith(store.VERSION_PREFIX + version) for name in written)
        done = F.when(F.col("run_date") <= F.lit(day), 1).otherwise(F.col("was")).cast("int")
        return day, store.write_version(started.select("fto_no", done.alias("done")), f"{target}/queue", number=int(version) * ATTEMPTS + attempt)

    store.run_together([lambda d=day: queue_after(d) for day in days])


# ---------------------------------------------------------------------------
# The stage run
# ---------------------------------------------------------------------------

def stage_queue_run(spark: SparkSession, queue: DataFrame, pages: DataFrame, stages: DataFrame, target: str,
                    run_ts: datetime | None = None) -> DataFrame:
    """List the orders at all stages and bring the queue up to date with them.

    Returns the queue after the run, one row per order number: stored ones with
    ``done`` as it was (1 before 0 before NULL) and newly listed ones at 0, each with
    the type of its latest overview (else the stored one), the stage it is at, and
    ``is_new``. Starting again from that queue gives the same rows, none of them new.

    Written under ``target``, in this order: one CSV dataset per stage in place of
    the earlier lists, an alert for each stage without orders, the queue's
    progress, and last the queue as a new version.
    """
    index = store.checkpoint(discovery.kept_index(pages, stages))
    names = [row["stage"] for row in stages.select("stage").collect()]  # the fixed catalogue of stages
    discovery.write_stage_csv(spark, index, f"{target}/stage_csv", names, f"{target}/stage_index_staging")
    run_ts = run_ts or ledger_load.run_time(pages)
    for row in discovery.empty_stages(index, stages).collect():
        ledger_load.raise_alert(spark, target, EMPTY_STAGE_CODE, {"stage": row["stage"]}, run_ts)

    stored = queue.groupBy("fto_no").agg(F.max("done").cast("int").alias("done"), F.min("fto_type").alias("stored_type"))
    listed = discovery.current_stages(index).select("fto_no", "stage")
    merged = (stored.withColumn("is_new", F.lit(False)).join(listed, "fto_no", "full")
              .join(queue_ops.latest_type(tracking.current_overviews(pages)), "fto_no", "left"))
    is_new = F.coalesce("is_new", F.lit(True))
    after = merged.select("fto_no", F.when(is_new, 0).otherwise(F.col("done")).cast("int").alias("done"),
                          F.coalesce("_new_type", "stored_type").alias("fto_type"), "stage", is_new.alias("is_new"))
    after = store.checkpoint(after)
    store.write_version(queue_ops.progress(after), f"{target}/stage_run_progress")
    return spark.read.parquet(store.write_version(after, f"{target}/stage_queue"))


# ---------------------------------------------------------------------------
# What to fetch next
# ---------------------------------------------------------------------------

def refetch_plan(orders: DataFrame, pages: DataFrame) -> DataFrame:
    """The status pages to fetch next, with the first reason that applies.

    ``missing``: never fetched; ``unreadable``: its overview can't be read; ``empty``:
    it has no payment row; ``undecided``: the bank has still to decide on some
    payments. Orders whose payments are all decided, and readable ones of type
    exactly Material, need no fetch. ``orders`` has a column ``fto_no``.
    """
    numbers = orders.select(strip("fto_no").alias("fto_no")).where("fto_no != ''").distinct()
    wanted = wage.detail_urls(numbers.withColumn("done", F.lit(0)))
    found = page_outcomes(wage.parsed_status(wage.pages_of(pages, wage.winning_fetches(pages, wanted))))
    material = F.col("reason").isNull() & F.col("fto_type").eqNullSafe("Material")
    why = (F.when(F.col("page_id").isNull(), "missing").when(F.col("reason").isNotNull(), "unreadable")
           .when(material, None).when(F.col("kept") == 0, "empty").when(F.col("undecided") > 0, "undecided"))
    return (wanted.join(found, "url", "left").select(
        "fto_no", "url", why.alias("reason"), F.col("fetched_at").alias("last_fetch"), F.coalesce("undecided", F.lit(0)).alias("undecided"),
        F.col("undecided_due").cast("decimal(28,2)").alias("amount")).where("reason is not null"))


def as_seed_files(urls: DataFrame, name: str, per_file: int = 10_000) -> DataFrame:
    """Urls as seed files: JSON arrays of about ``per_file`` urls each."""
    files = urls.count() // per_file + 1
    dealt = urls.groupBy(F.pmod(F.xxhash64("url"), F.lit(files)).alias("file_id")).agg(F.to_json(F.sort_array(F.collect_list("url"))).alias("content"))
    return dealt.select("file_id", F.format_string(name + "_%05d.json", "file_id").alias("file_name"), F.lit("json").alias("format"), "content")


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables
# ---------------------------------------------------------------------------

def wage_load_summary_job(spark, root) -> DataFrame:
    return wage_load_summary(read_queue(spark, root), read_pages(spark, root))


def replay_daily_runs(spark, root) -> DataFrame:
    """Replay the daily run over all stored fetch days, in a store of its own beside the live ledger."""
    return replay_days(spark, read_queue(spark, root), read_pages(spark, root), f"{ledger_load.store_root(spark, root)}/replay")


def stage_queue_run_job(spark, root) -> DataFrame:
    return stage_queue_run(spark, read_queue(spark, root), read_pages(spark, root),
                           discovery.stages_table(spark, root), ledger_load.store_root(spark, root))


def refetch_plan_job(spark, root) -> DataFrame:
    """The fetch plan for all queued and listed orders; its urls are also written as seed files."""
    pages, stages = read_pages(spark, root), discovery.stages_table(spark, root)
    orders = read_queue(spark, root).select("fto_no").unionByName(discovery.kept_index(pages, stages).select("fto_no"))
    target = ledger_load.store_root(spark, root)
    plan = spark.read.parquet(store.write_version(refetch_plan(orders, pages), f"{target}/refetch_plan"))
    store.write_version(as_seed_files(plan.select("url"), "refetch"), f"{target}/refetch_seeds")
    return plan
