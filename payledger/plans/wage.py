"""Wage payments of status pages: the main ledger's input.

Flow: pending queue orders → their status page urls → the current stored
fetch of each url → one parse → overview and routing → rows of the wage
table → validation → cleaning and typing → lineage. Rejected pages and
rows are kept apart with a reason instead of being lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions.parse import STATUS_FTO_PATTERN, capture
from payledger.functions.time import utc_date
from payledger.operators import clean, extract, validate
from payledger.operators.html import parse_pages
from payledger.operators.pages import distinct_fetches, is_status, latest_fetch
from payledger.sinks import store

# Where an order's status page lives, and the fixed query parameters.
STATUS_BASE = "https://mis.portal.example/payorders/fto/fto_status_dtl.aspx?"
FIN_YEAR = "2020-2021"
STATE_CODE = "33"

REJECT_COLUMNS = ("step", "reason", "url", "page_id", "row_idx")


def pending_orders(queue: DataFrame) -> DataFrame:
    """Queue rows still pending (done = 0; NULL is not pending), repeats kept."""
    return queue.where(F.col("done") == 0).select("fto_no")


def detail_urls(queue: DataFrame, base: str = STATUS_BASE, fin_year: str = FIN_YEAR,
                state_code: str = STATE_CODE) -> DataFrame:
    """The status page url of each distinct pending order, nothing encoded."""
    return (pending_orders(queue).distinct()
            .select("fto_no", F.concat(F.lit(base), F.lit("fto_no="), F.col("fto_no"),
                                       F.lit("&fin_year=" + fin_year),
                                       F.lit("&state_code=" + state_code)).alias("url")))


def current_status_pages(pages: DataFrame) -> DataFrame:
    """Latest fetch of every status page url."""
    return latest_fetch(pages.where(is_status(F.col("url"))))


def winning_fetches(pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """``url, page_id`` of the latest fetch of each wanted status page, found without reading any html."""
    return (pages.where(is_status(F.col("url"))).select("url", "page_id", "fetched_at").join(wanted.select("url"), "url", "left_semi")
            .groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")))


def winning_fetches_by_day(pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """``url, run_date, page_id``: the latest fetch of each wanted status page on each UTC day that has one."""
    days = pages.where(is_status(F.col("url"))).select("url", "page_id", "fetched_at", utc_date(pages, "fetched_at").alias("run_date"))
    return (days.join(wanted.select("url"), "url", "left_semi").groupBy("url", "run_date")
            .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")))


def pages_of(pages: DataFrame, winners: DataFrame) -> DataFrame:
    """The stored pages named by ``winners``, each once."""
    named = pages.where(is_status(F.col("url"))).join(winners.select("page_id"), "page_id", "left_semi")
    return distinct_fetches(named)


def parsed_status(current: DataFrame) -> DataFrame:
    """Parse status pages and attach their overview (and its reject reason)."""
    parsed = parse_pages(current, rows=True, links=False, texts=extract.OVERVIEW_TABLE)
    return extract.overview(parsed)


def raw_wage_rows(with_overview: DataFrame) -> DataFrame:
    return extract.wage_rows(with_overview)


@dataclass
class WageLoad:
    rows: DataFrame        # ledger rows (typed, cleaned)
    rejects: DataFrame     # step, reason, url, page_id, row_idx
    overview: DataFrame    # page_id, url, fetched_at, fto_no, fto_type of parsed pages


def wage_payments(with_overview: DataFrame) -> WageLoad:
    """Ledger rows, rejects and overviews of already parsed status pages."""
    checked = validate.validate_wage(raw_wage_rows(with_overview))
    rows = clean.to_ledger(checked.where(F.col("reason").isNull()), clean.WAGE_TITLE_COLS)
    row_rejects = checked.where(F.col("reason").isNotNull()).select(
        F.lit("validate").alias("step"), "reason", "url", "page_id",
        F.col("row_idx").cast("int").alias("row_idx"))
    page_rejects = with_overview.where(F.col("overview_reason").isNotNull()).select(
        F.lit("overview").alias("step"), F.col("overview_reason").alias("reason"), "url",
        "page_id", F.lit(None).cast("int").alias("row_idx"))
    ov = with_overview.where(F.col("overview_reason").isNull()).select(
        "page_id", "url", "fetched_at", F.col("ov_fto_no").alias("fto_no"),
        F.col("ov_fto_type").alias("fto_type"))
    return WageLoad(rows, page_rejects.unionByName(row_rejects), ov)


def load_pending_wages(queue: DataFrame, pages: DataFrame, materialize=None) -> WageLoad:
    """Wage payments of the pending orders' current status pages.

    The current fetches are chosen among the wanted urls by their small
    columns; only the pages chosen are sorted, moved and parsed.
    Wanted urls without a stored page are reported as ``fetch/missing_page``.
    ``materialize`` (for example a checkpoint) is applied to the parsed
    pages when rows, rejects and overviews are all going to be written, so
    the pages are parsed once.
    """
    wanted = detail_urls(queue).select("url")
    winners = winning_fetches(pages, wanted)
    parsed = parsed_status(pages_of(pages, winners))
    if materialize is not None:
        parsed = materialize(parsed)
    load = wage_payments(parsed)
    missing = wanted.join(winners, "url", "left_anti").select(
        F.lit("fetch").alias("step"), F.lit("missing_page").alias("reason"), "url",
        F.lit(None).cast("long").alias("page_id"), F.lit(None).cast("int").alias("row_idx"))
    return WageLoad(load.rows, missing.unionByName(load.rejects), load.overview)


def ledger_columns(rows: DataFrame) -> DataFrame:
    """Ledger rows with exactly the published columns."""
    return rows.select(*clean.LEDGER_COLS).withColumn("row_idx", F.col("row_idx").cast("int"))


def current_wage_payments(pages: DataFrame) -> DataFrame:
    """Kept, cleaned wage rows of the current fetch of every status page.

    Not limited to pending orders: the basis of the payment reports.
    Keeps fetched_at and url for downstream ordering.
    """
    return wage_payments(parsed_status(current_status_pages(pages))).rows


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables: (spark, root) -> DataFrame
# ---------------------------------------------------------------------------

def _tables(spark, root):
    from payledger.sources.tables import pages, queue
    return pages(spark, root), queue(spark, root)


def _current_parsed(spark, root) -> DataFrame:
    pages, _ = _tables(spark, root)
    return parsed_status(current_status_pages(pages))


def overview_job(spark, root) -> DataFrame:
    """The twelve overview values of each current status page that parses.

    The other pages are written to the ledger store as ``overview_rejects``.
    """
    from payledger.plans.ledger_load import store_root

    parsed = store.checkpoint(_current_parsed(spark, root).drop("wage_table_rows"))
    store.write_version(overview_rejects(parsed), f"{store_root(spark, root)}/overview_rejects")
    ov = parsed.where(F.col("overview_reason").isNull())
    return ov.select("page_id", *[F.col(f"ov_{n}").alias(n) for n in extract.OVERVIEW_FIELDS])


def overview_rejects(with_overview: DataFrame) -> DataFrame:
    """Status pages whose overview can't be read: the reason, and how many of its values were found.

    These pages and those with an overview are all status pages, so the list is
    what has to be fetched again.
    """
    return with_overview.where(F.col("overview_reason").isNotNull()).select(
        "page_id", "url", capture(F.col("url"), STATUS_FTO_PATTERN).alias("fto_no"),
        F.col("overview_reason").alias("reason"), F.col("overview_found").alias("found"))


def overview_rejects_job(spark, root) -> DataFrame:
    """Rejected overviews of the current status pages."""
    return overview_rejects(_current_parsed(spark, root))


def route_by_fto_type_job(spark, root) -> DataFrame:
    """Which current status pages yield wage rows (all but type exactly Material)."""
    ov = _current_parsed(spark, root).where(F.col("overview_reason").isNull())
    return ov.select(
        "page_id", capture(F.col("url"), STATUS_FTO_PATTERN).alias("fto_no"),
        F.col("ov_fto_type").alias("fto_type"),
        (~F.col("ov_fto_type").eqNullSafe("Material")).alias("yields_wage_rows"))


RAW_WAGE_COLUMNS = ("page_id", "row_idx", "fto_no") + tuple(n for n, _ in extract.WAGE_CELLS)


def extract_wage_txns_job(spark, root) -> DataFrame:
    """Raw wage rows (unstripped text) of every current status page."""
    return raw_wage_rows(_current_parsed(spark, root)).select(*RAW_WAGE_COLUMNS)


def validate_wage_txns_job(spark, root) -> DataFrame:
    """Each raw wage row with the first failed rule (NULL when kept)."""
    raw = raw_wage_rows(_current_parsed(spark, root))
    return validate.validate_wage(raw).select("page_id", "row_idx", "reason")


def normalize_text_job(spark, root, title_cols=clean.WAGE_TITLE_COLS) -> DataFrame:
    """Raw wage rows stripped, with the listed columns title-cased."""
    raw = raw_wage_rows(_current_parsed(spark, root))
    text_cols = [n for n, _ in extract.WAGE_CELLS]
    out = clean.normalize_text(raw, text_cols, title_cols)
    return out.select("page_id", "row_idx", "block_name", "app_name",
                      "prmry_acc_holder_name", "status", "rejection_reason")


def normalize_types_job(spark, root) -> DataFrame:
    """Dates and amounts of raw wage rows as typed values, with date_error."""
    raw = raw_wage_rows(_current_parsed(spark, root))
    return clean.normalize_types(raw).select(
        "page_id", "row_idx", "transact_date", "processed_date",
        "credit_amt_due", "credit_amt_actual", "date_error")


def stamp_lineage_job(spark, root) -> DataFrame:
    """Order number, server and UTC scrape date/time of each raw wage row's page."""
    raw = raw_wage_rows(_current_parsed(spark, root))
    return clean.stamp_lineage(raw).select(
        "page_id", "row_idx", "fto_no", "server", "scrape_date", "scrape_time")


def scan_pending_queue_job(spark, root) -> DataFrame:
    """Order numbers still pending in the queue, as stored, repeats kept."""
    _, queue = _tables(spark, root)
    return pending_orders(queue)


def build_detail_urls_job(spark, root) -> DataFrame:
    """Status page url of each distinct pending order."""
    _, queue = _tables(spark, root)
    return detail_urls(queue)


def resolve_pages_job(spark, root) -> DataFrame:
    """Each wanted status url with its latest stored fetch, or found = false.

    One aggregate over the light columns (url, page_id, fetched_at) of the
    page table gives both the latest page and the fetch count per url.
    """
    pages, queue = _tables(spark, root)
    wanted = detail_urls(queue).select("url")
    stats = (pages.select("url", "page_id", "fetched_at").groupBy("url").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"),
        F.count_distinct("page_id").alias("fetches")))
    out = wanted.join(stats, "url", "left")
    return out.select("url", "page_id", F.col("page_id").isNotNull().alias("found"),
                      F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"))


def collect_rejects_job(spark, root) -> DataFrame:
    """Every missing page, unparsable page and rejected row of the wage load."""
    pages, queue = _tables(spark, root)
    return load_pending_wages(queue, pages, materialize=store.checkpoint).rejects.select(*REJECT_COLUMNS)


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rows per step and reason."""
    return rejects.groupBy("step", "reason").agg(F.count(F.lit(1)).alias("rows"))


def reject_summary_job(spark, root) -> DataFrame:
    """Wage-load rejects counted per step and reason."""
    pages, queue = _tables(spark, root)
    return reject_summary(load_pending_wages(queue, pages, materialize=store.checkpoint).rejects)


def pending_wage_rows(spark, root) -> DataFrame:
    """Cleaned wage payments on the orders still pending (no tables written)."""
    pages, queue = _tables(spark, root)
    return ledger_columns(load_pending_wages(queue, pages).rows)


# Reference SQL (DuckDB, input tables as views) stating what the queue jobs return.
PENDING_ORDERS_SQL = "SELECT fto_no FROM fto_queue WHERE done = 0"

DETAIL_URLS_SQL = """
SELECT DISTINCT fto_no,
       'https://mis.portal.example/payorders/fto/fto_status_dtl.aspx?fto_no=' || fto_no
       || '&fin_year=2020-2021&state_code=33' AS url
FROM fto_queue WHERE done = 0
"""

RESOLVE_PAGES_SQL = """
WITH wanted AS (
  SELECT DISTINCT 'https://mis.portal.example/payorders/fto/fto_status_dtl.aspx?fto_no=' || fto_no
         || '&fin_year=2020-2021&state_code=33' AS url
  FROM fto_queue WHERE done = 0),
stats AS (
  SELECT url, arg_max(page_id, struct_pack(f := fetched_at, p := page_id)) AS page_id,
         count(DISTINCT page_id) AS fetches
  FROM fto_pages GROUP BY url)
SELECT w.url, s.page_id, s.page_id IS NOT NULL AS found, coalesce(s.fetches, 0) AS fetches
FROM wanted w LEFT JOIN stats s ON w.url = s.url
"""
