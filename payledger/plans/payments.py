"""Payments of all page layouts in one table, and what is published or reported from their history."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.functions.parse import DETAIL_FTO_PATTERN, STATUS_FTO_PATTERN, amount, capture, dmy_date
from payledger.functions.text import strip, title_case, upper_strip
from payledger.functions.time import utc_month
from payledger.operators import extract, validate
from payledger.operators.html import parse_pages
from payledger.operators.pages import is_branch, is_material, is_status, latest_fetch
from payledger.plans import wage
from payledger.sinks import store
from payledger.sources.tables import pages as read_pages

TOTAL_TYPE = "decimal(28,2)"
# Each layout's cells, the column that names who is paid, and its validation rules.
LAYOUTS = {
    "wage": (dict(extract.WAGE_CELLS), "app_name", validate.wage_rules),
    "branch": (dict(extract.BRANCH_CELLS), "app_name", validate.branch_rules),
    "material": (dict(extract.MATERIAL_CELLS), "vendor_name", validate.material_rules),
}
CHECKED = ("block_name", "wage_list_no", "ifsc_code", "transact_ref_no", "transact_date", "processed_date",
           "credit_amt_due", "credit_amt_actual", "status")
# Setting that holds the secret behind the worker names of research releases.
SECRET_SETTING = "spark.payledger.release.secret"
MIN_WORKERS = 5


def by_layout(value) -> Column:
    """``value(layout)`` for the row's own layout."""
    return F.coalesce(*[F.when(F.col("layout") == name, value(name)) for name in LAYOUTS])


def payments_of_all_layouts(pages: DataFrame) -> DataFrame:
    """Kept payment rows of the current fetch of every status, branch and material page.

    The layouts share one scan, one shuffle and one parse of the pages; a row's
    layout only decides which cell holds which value and which rules it has to pass.
    """
    url = F.col("url")
    current = latest_fetch(pages.where(is_status(url) | is_branch(url) | is_material(url)), ("page_id", "url", "html", "fetched_at"))
    parsed = parse_pages(current, rows=True, links=False, texts=extract.OVERVIEW_TABLE)
    detail = F.filter("doc.rows", lambda r: r["doc_row_idx"] >= extract.DETAIL_FIRST_ROW)
    parsed = extract.overview(parsed.withColumns({
        "branch_rows": F.when(is_branch(url) & (F.col("doc.ntables") >= 3), detail),
        "material_rows": F.when(is_material(url) & (F.col("doc.ntables") >= 2), detail)}))
    tables = F.array(F.struct(F.lit("wage").alias("layout"), F.when(is_status(url), F.col("wage_table_rows")).alias("rows")),
                     F.struct(F.lit("branch").alias("layout"), F.col("branch_rows").alias("rows")),
                     F.struct(F.lit("material").alias("layout"), F.col("material_rows").alias("rows")))
    rows = (parsed.select("page_id", "url", "fetched_at", F.inline(tables))
            .select("page_id", "url", "fetched_at", "layout", F.explode("rows").alias("r")))

    def cell(column: str | None, layout: str) -> Column:
        place = LAYOUTS[layout][0].get(column or LAYOUTS[layout][1])
        return strip(F.try_element_at(F.col("r.cells"), F.lit(place))) if place else F.lit(None).cast("string")

    rows = rows.select("page_id", F.col("r.doc_row_idx").cast("int").alias("row_idx"), "fetched_at", "layout",
                       F.when(F.col("layout") == "wage", capture("url", STATUS_FTO_PATTERN)).otherwise(capture("url", DETAIL_FTO_PATTERN)).alias("fto_no"),
                       by_layout(lambda layout: cell(None, layout)).alias("payee"),
                       *[by_layout(lambda layout: cell(c, layout)).alias(c) for c in CHECKED])
    kept = rows.where(by_layout(lambda layout: validate.first_failure(LAYOUTS[layout][2]())).isNull())
    return kept.select("transact_ref_no", "layout", "fto_no", "page_id", "row_idx", "fetched_at",
                       F.when(F.col("layout") == "material", F.col("payee")).otherwise(title_case("payee")).alias("payee"),
                       dmy_date("transact_date").alias("transact_date"), amount("credit_amt_due").alias("credit_amt_due"),
                       amount("credit_amt_actual").alias("credit_amt_actual"), title_case("status").alias("status"),
                       dmy_date("processed_date").alias("processed_date"))


def newest_per_reference(payments: DataFrame) -> DataFrame:
    """One row per payment reference, whole, from the page fetched last (ties: larger page_id, then the first row there).

    ``copies`` counts the rows with the reference and ``layouts`` lists where it
    stands. Rows without a reference are left out.
    """
    values = [c for c in payments.columns if c not in ("transact_ref_no", "fetched_at")]
    newest = F.max_by(F.struct(*values), F.struct("fetched_at", "page_id", -F.col("row_idx")))
    return (payments.where(F.col("transact_ref_no") != "").groupBy("transact_ref_no")
            .agg(newest.alias("p"), F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("layout")).alias("layouts"))
            .select("transact_ref_no", "p.*", "copies", "layouts"))


# ---------------------------------------------------------------------------
# Totals as they were known
# ---------------------------------------------------------------------------

def restated_totals(pages: DataFrame) -> DataFrame:
    """Wage totals per transaction month as known at the end of each calendar month.

    A fetch counts from its month until the month in which its url is fetched
    again, even if the later fetch can't be read. Columns: ``known_month,
    transact_month, payments, processed, rejected, credited``.
    """
    month = utc_month(pages, "fetched_at")
    last = pages.agg(F.max(month)).first()[0]
    status = pages.where(is_status(F.col("url")))
    # A url has at most one row a month here, so its list is short.
    winners = (status.select("url", "page_id", "fetched_at", month.alias("month")).groupBy("url", "month")
               .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
               .groupBy("url").agg(F.array_sort(F.collect_list(F.struct("month", "page_id"))).alias("f")))
    until = F.transform("f", lambda x, i: F.struct(x["page_id"].alias("page_id"), x["month"].alias("since"), F.coalesce(
        F.add_months(F.get(F.col("f.month"), i + 1), -1), F.lit(last)).alias("until")))
    spans = winners.select(F.inline(until))
    rows = wage.wage_payments(wage.parsed_status(wage.pages_of(pages, spans))).rows
    status_is = lambda word: F.lower("status") == word
    figures = (rows.join(spans, "page_id").groupBy("since", "until", F.trunc("transact_date", "month").alias("transact_month"))
               .agg(F.count(F.lit(1)).alias("payments"), F.count_if(status_is("processed")).alias("processed"),
                    F.count_if(status_is("rejected")).alias("rejected"), F.sum("credit_amt_actual").alias("credited")))
    known = figures.withColumn("known_month", F.explode(F.sequence("since", "until", F.expr("interval 1 month"))))
    return known.groupBy("known_month", "transact_month").agg(
        *[F.sum(c).alias(c) for c in ("payments", "processed", "rejected")], F.sum("credited").cast(TOTAL_TYPE).alias("credited"))


# ---------------------------------------------------------------------------
# Release for research
# ---------------------------------------------------------------------------

def keyed_digest(c: str, secret: str) -> Column:
    """HMAC-SHA-256 of a text column in hex; NULL stays NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(F.col(c), "UTF-8")), 256))), 256)


def research_release(payments: DataFrame, secret: str, min_workers: int = MIN_WORKERS) -> DataFrame:
    """Wage payments without names, job cards, accounts or references.

    ``worker`` stands for a job card: the same in every release made with the same
    secret, and not to be found out without it. All payments of a block and month
    with fewer than ``min_workers`` workers are left out.
    """
    rows = payments.withColumn("jcn", upper_strip("jcn")).select(
        keyed_digest("jcn", secret).alias("worker"), capture("fto_no", r"CH(\d{7})").alias("block_code"),
        F.trunc("transact_date", "month").alias("month"), F.datediff("processed_date", "transact_date").alias("days"),
        "credit_amt_due", "credit_amt_actual", "status", "rejection_reason")
    rows = store.checkpoint(rows)
    enough = (rows.groupBy(F.col("block_code").alias("_block"), F.col("month").alias("_month"))
              .agg(F.count_distinct("worker").alias("workers")).where(F.col("workers") >= min_workers))
    return rows.join(enough, F.col("block_code").eqNullSafe(F.col("_block")) & F.col("month").eqNullSafe(F.col("_month")), "left_semi")


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables
# ---------------------------------------------------------------------------

def unified_payments_job(spark, root) -> DataFrame:
    """The newest record of every payment on wage, branch and material pages."""
    return newest_per_reference(payments_of_all_layouts(read_pages(spark, root)))


def restated_monthly_totals_job(spark, root) -> DataFrame:
    return restated_totals(read_pages(spark, root))


def research_release_job(spark, root) -> DataFrame:
    """Release made with the secret in the setting ``spark.payledger.release.secret``.

    Without one a new secret is drawn, so this release can't be linked to others.
    """
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    return research_release(wage.current_wage_payments(read_pages(spark, root)), secret)
