"""Reports over the payment rows and the page store.

"Current payments" are the kept, cleaned wage rows of the current fetch
of every status page (not only pending orders). Aggregates are plain
``groupBy`` aggregates, which combine partially before the shuffle, so a
block or bank holding a large share of the rows does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions.text import strip, title_case
from payledger.operators import clean, extract, validate
from payledger.operators.html import parse_pages
from payledger.operators.pages import LINK_COLUMNS, distinct_fetches, is_status, latest_fetch
from payledger.operators.rank import top_k_rank
from payledger.operators.sequence import max_before, previous_in_order
from payledger.plans import branch, discovery, wage
from payledger.sources.tables import pages as read_pages, queue as read_queue

TOTAL_TYPE = "decimal(28,2)"
# Stage of the catalogue behind each per-block order counter.
STAGE_COUNTERS = (
    ("first_sign", "fst_sig"), ("first_sign_pending", "fst_sig_not"),
    ("second_sign", "sec_sig"), ("second_sign_pending", "sec_sig_not"),
    ("fto_sent_bank", "sb"), ("fto_partial_bank", "pp"),
    ("fto_pending_bank", "P"), ("fto_processed_bank", "pb"),
)


def current_payments(spark, root) -> DataFrame:
    return wage.current_wage_payments(read_pages(spark, root))


def _status_is(value: str):
    return F.lower(F.col("status")) == value


def rejections_by_reason_job(spark, root) -> DataFrame:
    """Rejected payments and their amount per block and rejection reason."""
    rejected = current_payments(spark, root).where(_status_is("rejected"))
    return rejected.groupBy("block_name", "rejection_reason").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("credit_amt_due").cast(TOTAL_TYPE).alias("amount"))


def bank_rejection_rates_job(spark, root) -> DataFrame:
    """Share of decided (processed or rejected) payments rejected, per bank branch code."""
    decided = current_payments(spark, root).where(
        (_status_is("processed") | _status_is("rejected")) & F.col("ifsc_code").isNotNull())
    out = decided.groupBy("ifsc_code").agg(
        F.count(F.lit(1)).alias("decided"), F.count_if(_status_is("rejected")).alias("rejected"))
    return out.withColumn("rate", F.col("rejected") / F.col("decided"))


def worker_totals(payments: DataFrame, group=()) -> DataFrame:
    rows = payments.withColumn("jcn", F.upper(strip("jcn"))).where(F.col("jcn").isNotNull())
    return rows.groupBy(*group, "jcn").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("credit_amt_due").cast(TOTAL_TYPE).alias("due"),
        F.sum("credit_amt_actual").cast(TOTAL_TYPE).alias("credited"),
        F.count_distinct("fto_no").alias("orders"))


def worker_payment_totals_job(spark, root) -> DataFrame:
    """Payments, amounts due and credited, and orders per job card."""
    return worker_totals(current_payments(spark, root)).select(
        "jcn", "payments", "due", "credited", "orders")


def top_workers_by_block_job(spark, root, k: int = 10) -> DataFrame:
    """The k job cards credited most in each block (ties share a rank)."""
    totals = worker_totals(current_payments(spark, root), group=("block_name",))
    return top_k_rank(totals, "block_name", "jcn", "credited", k).select(
        "block_name", "jcn", "credited", "rank")


def distinct_workers_approx_job(spark, root) -> DataFrame:
    """Approximate distinct job cards per block (HyperLogLog++), exact payment count.

    A relative standard deviation of 2% keeps the estimate within 5% of
    the exact count with better than 95% confidence.
    """
    pay = current_payments(spark, root).withColumn("jcn", F.upper(strip("jcn")))
    return pay.groupBy("block_name").agg(
        F.approx_count_distinct("jcn", rsd=0.02).alias("workers"),
        F.count(F.lit(1)).alias("payments"))


def payment_delay_quantiles_job(spark, root) -> DataFrame:
    """Approximate quartiles of days from transaction to processing, per block."""
    pay = current_payments(spark, root).where(
        F.col("transact_date").isNotNull() & F.col("processed_date").isNotNull())
    delay = F.datediff("processed_date", "transact_date")
    q = F.percentile_approx(delay, [0.25, 0.5, 0.75], 1000)
    out = pay.groupBy("block_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("block_name", "n", *[F.col("q")[i].cast("int").alias(n)
                                            for i, n in enumerate(("p25", "p50", "p75"))])


def pending_wage_payments_job(spark, root) -> DataFrame:
    """Per pending order: payments, total due and rejected payments."""
    rows = wage.load_pending_wages(read_queue(spark, root), read_pages(spark, root)).rows
    return rows.groupBy("fto_no").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("credit_amt_due").cast(TOTAL_TYPE).alias("due_total"),
        F.count_if(_status_is("rejected")).alias("rejected"))


def duplicate_payment_refs_job(spark, root) -> DataFrame:
    """References on two or more kept rows of the same layout (current fetches)."""
    pages = read_pages(spark, root)
    wage_rows = validate.validate_wage(wage.raw_wage_rows(wage.parsed_status(wage.current_status_pages(pages))))
    branch_rows = validate.validate_branch(branch.raw_branch_rows(branch.current_branch_pages(pages)))
    rows = (wage_rows.where(F.col("reason").isNull()).select(F.lit("wage").alias("layout"), "transact_ref_no", "fto_no")
            .unionByName(branch_rows.where(F.col("reason").isNull())
                         .select(F.lit("branch").alias("layout"), "transact_ref_no", "fto_no")))
    out = rows.withColumn("transact_ref_no", strip("transact_ref_no")).groupBy("layout", "transact_ref_no").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("fto_no").alias("orders"))
    return out.where(F.col("occurrences") >= 2)


def all_status_payments(pages: DataFrame) -> DataFrame:
    """Kept, cleaned wage rows of every distinct fetch of every status page."""
    fetches = distinct_fetches(pages.where(is_status(F.col("url"))))
    return wage.wage_payments(wage.parsed_status(fetches)).rows


def ifsc_bank_conflicts_job(spark, root) -> DataFrame:
    """Bank branch codes seen with two or more bank codes, over all fetches."""
    rows = all_status_payments(read_pages(spark, root))
    out = rows.groupBy("ifsc_code").agg(
        F.array_sort(F.collect_set("bank_code")).alias("bank_codes"),
        F.count(F.lit(1)).alias("rows"))
    return out.where(F.size("bank_codes") >= 2)


def block_summary_job(spark, root) -> DataFrame:
    """Per block: orders at each stage (stage index) and payments by bank response."""
    pages, queue = read_pages(spark, root), read_queue(spark, root)
    orders = (discovery.kept_index(pages, discovery.stages_table(spark, root))
              .select("block_code", "stage", "fto_no").distinct())
    order_counts = orders.groupBy("block_code").agg(
        F.count_distinct("fto_no").alias("total_fto"),
        *[F.count_if(F.col("stage") == stage).alias(name) for name, stage in STAGE_COUNTERS])
    rows = wage.load_pending_wages(queue, pages).rows
    pay_counts = (rows.withColumn("block_code", F.regexp_extract("fto_no", r"CH(\d{7})", 1))
                  .groupBy("block_code").agg(
                      F.count_if(_status_is("processed")).alias("transact_processed"),
                      F.count_if(_status_is("rejected")).alias("transact_rejected"),
                      F.count(F.lit(1)).alias("transact_total")))
    # Null-safe, so a NULL block on both sides is still one row.
    pay_counts = pay_counts.withColumnRenamed("block_code", "_pay_block")
    out = order_counts.join(pay_counts, F.col("block_code").eqNullSafe(F.col("_pay_block")), "full")
    counters = ["total_fto"] + [n for n, _ in STAGE_COUNTERS] + [
        "transact_processed", "transact_rejected", "transact_total"]
    block = F.coalesce(F.col("block_code"), F.col("_pay_block")).alias("block_code")
    return out.select(block, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counters])


def _first_per_fetch(rows: DataFrame) -> DataFrame:
    """A reference's first row on each fetch, with its title-cased status."""
    first = rows.groupBy("url", "page_id", "fetched_at", "transact_ref_no").agg(
        F.min_by("status", "row_idx").alias("status"))
    return first.withColumn("status", title_case("status"))


def payment_status_changes_job(spark, root) -> DataFrame:
    """Payments whose status changed between consecutive fetches of a status page.

    Each fetch learns the page_id of the url's previous fetch (spread by
    range, so a page refetched very often is not sequenced in one task);
    a payment row then meets its row on that previous fetch by an
    equi-join on (url, reference, page_id), at most one match per row.
    """
    pages = read_pages(spark, root)
    rows = _first_per_fetch(all_status_payments(pages))
    fetches = distinct_fetches(pages.where(is_status(F.col("url"))), ("page_id", "url", "fetched_at"))
    steps = previous_in_order(fetches, ["url"], ["fetched_at", "page_id"], ["page_id"]).where("prev_found")
    new = rows.join(steps.select("page_id", F.col("prev_page_id").alias("old_page_id")), "page_id")
    old = rows.select("url", "transact_ref_no", F.col("page_id").alias("old_page_id"),
                      F.col("status").alias("old_status"))
    paired = new.join(old, ["url", "transact_ref_no", "old_page_id"])
    changed = paired.where(~F.col("status").eqNullSafe(F.col("old_status")))
    return changed.select("url", "transact_ref_no", "old_page_id", F.col("page_id").alias("new_page_id"),
                          "old_status", F.col("status").alias("new_status"))


def payment_status_history_job(spark, root) -> DataFrame:
    """Type-2 history: one version per run of equal statuses across fetches.

    A version starts where the status differs from the reference's previous
    fetch; it ends at the next start. Both neighbours are found by range, so
    a reference seen on a very often refetched page is not one task's sort.
    """
    rows = _first_per_fetch(all_status_payments(read_pages(spark, root)))
    per_ref = rows.groupBy("transact_ref_no", "fetched_at", "page_id").agg(
        F.first("status").alias("status"))
    marked = previous_in_order(per_ref, ["transact_ref_no"], ["fetched_at", "page_id"], ["status"])
    starts = marked.where(~F.col("prev_found") | ~F.col("status").eqNullSafe(F.col("prev_status")))
    starts = starts.select("transact_ref_no", "fetched_at", "page_id", "status")
    ends = previous_in_order(starts, ["transact_ref_no"], ["fetched_at", "page_id"], ["fetched_at"],
                             prefix="next_", descending=True)
    out = ends.select("transact_ref_no", "status", F.col("fetched_at").alias("valid_from"),
                      F.col("next_fetched_at").alias("valid_to"))
    return out.withColumn("is_current", F.col("valid_to").isNull())


def compare_main_alt_ledgers_job(spark, root) -> DataFrame:
    """References whose main and alternate rows disagree, or that exist on one side only."""
    main = wage.load_pending_wages(read_queue(spark, root), read_pages(spark, root)).rows
    alt = branch.branch_ledger_rows(spark, root)

    def first(rows, tag):
        picked = F.min_by(F.struct("credit_amt_due", "status"), F.struct("page_id", "row_idx"))
        return rows.groupBy("transact_ref_no").agg(picked.alias("v")).select(
            "transact_ref_no", F.col("v.credit_amt_due").alias(f"{tag}_due"),
            F.col("v.status").alias(f"{tag}_status"), F.lit(True).alias(f"_{tag}"))

    both = first(main, "main").join(first(alt, "alt"), "transact_ref_no", "full")
    side = (F.when(F.col("_main") & F.col("_alt"), "both")
            .when(F.col("_main"), "main_only").otherwise("alt_only"))
    differs = (~F.col("main_due").eqNullSafe(F.col("alt_due"))
               | ~F.lower("main_status").eqNullSafe(F.lower("alt_status")))
    out = both.withColumn("side", side)
    return out.where((F.col("side") != "both") | differs).select(
        "transact_ref_no", "side", "main_due", "alt_due", "main_status", "alt_status")


def page_fetch_freshness_job(spark, root) -> DataFrame:
    """Per url: fetch counts, first and last fetch, current page and late arrivals.

    Copies of a fetch collapse first (counted, map-side). A fetch is late
    when an earlier page_id of its url was fetched later: the running
    maximum of fetched_at in page_id order, computed by range so a url
    fetched very often is spread over tasks.
    """
    pages = read_pages(spark, root).select("url", "page_id", "fetched_at")
    per_fetch = pages.groupBy("url", "page_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max("fetched_at").alias("fetched_at"))
    marked = max_before(per_fetch, ["url"], ["page_id"], "fetched_at", out="_later")
    late = F.coalesce(F.col("fetched_at") < F.col("_later"), F.lit(False))
    return marked.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum("copies").alias("rows"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("current_page_id"),
        F.sum(F.when(late, F.col("copies")).otherwise(0)).alias("late_rows"))


def unchanged_refetches_job(spark, root) -> DataFrame:
    """Per url fetched twice or more: refetches and those identical to the previous fetch.

    Pages are compared by SHA-256 digest and length, computed in the scan,
    so no html crosses the shuffle; the previous fetch of each url is found
    by range, so a url fetched very often is not sequenced in one task.
    """
    pages = read_pages(spark, root).select(
        "url", "page_id", "fetched_at", F.sha2("html", 256).alias("digest"), F.length("html").alias("size"))
    fetches = distinct_fetches(pages, ("page_id", "url", "fetched_at", "digest", "size"))
    seq = previous_in_order(fetches, ["url"], ["fetched_at", "page_id"], ["digest", "size"])
    same = F.col("prev_found") & (F.col("prev_digest") == F.col("digest")) & (F.col("prev_size") == F.col("size"))
    flagged = seq.withColumn("_same", F.coalesce(same, F.lit(False)))
    out = flagged.groupBy("url").agg(F.count(F.lit(1)).alias("n"), F.count_if("_same").alias("unchanged"))
    return out.where(F.col("n") >= 2).select("url", (F.col("n") - 1).alias("refetches"), "unchanged")


def _distinct_parsed(spark, root, rows: bool, links: bool) -> DataFrame:
    """Every distinct fetch parsed once.

    Copies are collapsed by an aggregate on page_id before the parse; the
    shuffle also spreads the CPU-bound parse over all tasks however the
    page files are laid out (a large row group cannot be split by a scan).
    """
    fetches = distinct_fetches(read_pages(spark, root), ("page_id", "html"))
    return parse_pages(fetches, rows=rows, links=links)


def extract_links_job(spark, root) -> DataFrame:
    """Every anchor href of every stored fetch; copies of a fetch count once."""
    return extract.links(_distinct_parsed(spark, root, rows=False, links=True)).select("page_id", "pos", "href")


def extract_table_rows_job(spark, root) -> DataFrame:
    """Every table row of every stored fetch; copies of a fetch count once."""
    return extract.table_rows(_distinct_parsed(spark, root, rows=True, links=False))


def extract_last_table_links_job(spark, root) -> DataFrame:
    """Links of each current page's last table, made absolute."""
    parsed = parse_pages(latest_fetch(read_pages(spark, root), LINK_COLUMNS), rows=False, links=True)
    return extract.last_table_links(parsed).select("page_id", "pos", "url")


# Reference SQL (DuckDB, input tables as views) for the page-store reports.
PAGE_FETCH_FRESHNESS_SQL = """
WITH marked AS (
  SELECT url, page_id, fetched_at,
         fetched_at < max(fetched_at) OVER (PARTITION BY url ORDER BY page_id
                                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
  FROM fto_pages)
SELECT url, count(DISTINCT page_id) AS fetches, count(*) AS rows,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       arg_max(page_id, struct_pack(f := fetched_at, p := page_id)) AS current_page_id,
       count(*) FILTER (WHERE late) AS late_rows
FROM marked GROUP BY url
"""

UNCHANGED_REFETCHES_SQL = """
WITH fetches AS (SELECT DISTINCT page_id, url, fetched_at, html FROM fto_pages),
flagged AS (
  SELECT url, coalesce(html = lag(html) OVER (PARTITION BY url ORDER BY fetched_at, page_id), false) AS same
  FROM fetches)
SELECT url, count(*) - 1 AS refetches, count(*) FILTER (WHERE same) AS unchanged
FROM flagged GROUP BY url HAVING count(*) >= 2
"""
