"""Vendor payments from material pages named in seed CSV files.

Seed rows and stored fetches name the same page with different Digest
tokens, so pages are matched on the url without that token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.parse import amount, canonical_url
from payledger.functions.text import strip
from payledger.operators import clean, extract, validate
from payledger.operators.html import parse_pages
from payledger.operators.pages import DETAIL_MARK, is_branch, is_material, latest_fetch
from payledger.plans import wage
from payledger.session import work_dir
from payledger.sinks import csv as csv_sink, store
from payledger.sources import seeds as seed_src
from payledger.sources.tables import pages as read_pages, read_table

MATERIAL_TEXT_COLS = tuple(n for n, _ in extract.MATERIAL_CELLS)
RAW_MATERIAL_COLUMNS = ("page_id", "row_idx", "fto_no") + MATERIAL_TEXT_COLS
MATERIAL_LOAD_COLUMNS = ("fto_no", "page_id", "row_idx") + MATERIAL_TEXT_COLS + (
    "server", "scrape_date", "scrape_time")


def current_material_pages(pages: DataFrame) -> DataFrame:
    return latest_fetch(pages.where(is_material(F.col("url"))))


def raw_material_rows(current: DataFrame) -> DataFrame:
    return extract.material_rows(parse_pages(current, rows=True, links=False))


def material_load(pages: DataFrame, seeds: DataFrame, materialize=None):
    """(kept rows, rejects) of the material pages named in the CSV seeds.

    Values are stripped only; dates and amounts stay text.
    """
    named = seed_src.scan_url_csv(seeds).where(F.col("url").isNotNull())
    wanted = named.select(canonical_url("url").alias("page_key")).distinct()
    keyed = pages.where(is_material(F.col("url"))).withColumn("page_key", canonical_url("url"))
    found = latest_fetch(keyed.join(wanted, "page_key", "left_semi"), key="page_key").drop("page_key")
    checked = validate.validate_material(raw_material_rows(found))
    if materialize is not None:
        checked = materialize(checked)
    rows = clean.stamp_lineage(checked.where(F.col("reason").isNull()))
    rejects = checked.where(F.col("reason").isNotNull()).select(
        F.lit("validate").alias("step"), "reason", "url", "page_id",
        F.col("row_idx").cast("int").alias("row_idx"))
    missing = (named.select("url").distinct().withColumn("page_key", canonical_url("url"))
               .join(keyed.select("page_key"), "page_key", "left_anti")).select(
        F.lit("fetch").alias("step"), F.lit("missing_page").alias("reason"), "url",
        F.lit(None).cast("long").alias("page_id"), F.lit(None).cast("int").alias("row_idx"))
    return rows.select(*MATERIAL_LOAD_COLUMNS, "fetched_at"), missing.unionByName(rejects)


def _inputs(spark, root):
    return read_pages(spark, root), read_table(spark, root, "seed_files")


def _target(spark, root) -> str:
    from payledger.plans.ledger_load import store_root
    return store_root(spark, root)


def material_payments_load(spark, root) -> DataFrame:
    """Load material rows, overwrite the material CSV and the rejects; return the rows."""
    pages, seeds = _inputs(spark, root)
    rows, rejects = material_load(pages, seeds, materialize=store.checkpoint)
    target = _target(spark, root)
    staged = store.write_version(rows, f"{target}/material_load")
    rows = spark.read.parquet(staged).select(*MATERIAL_LOAD_COLUMNS)
    store.write_version(rejects.select(*wage.REJECT_COLUMNS), f"{target}/rejects_material")
    csv_sink.write_csv(rows, f"{target}/material_csv")
    return rows.withColumn("row_idx", F.col("row_idx").cast("int"))


def write_txn_csv_job(spark, root) -> DataFrame:
    """Overwrite a CSV dataset of kept material rows and return what reads back."""
    pages, seeds = _inputs(spark, root)
    rows, _ = material_load(pages, seeds)
    cols = ("page_id", "row_idx", "transact_ref_no", "vendor_name", "credit_amt_due")
    path = f"{_target(spark, root)}/material_txn_csv"
    csv_sink.write_csv(rows.select(*cols), path)
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
    return csv_sink.read_csv(spark, path, schema)


def extract_material_txns_job(spark, root) -> DataFrame:
    pages, _ = _inputs(spark, root)
    return raw_material_rows(current_material_pages(pages)).select(*RAW_MATERIAL_COLUMNS)


def validate_material_txns_job(spark, root) -> DataFrame:
    pages, _ = _inputs(spark, root)
    return validate.validate_material(raw_material_rows(current_material_pages(pages))).select(
        "page_id", "row_idx", "reason")


def vendor_payment_totals_job(spark, root) -> DataFrame:
    """Per vendor: distinct names, payments and amount due on current material pages."""
    pages, _ = _inputs(spark, root)
    kept = validate.validate_material(raw_material_rows(current_material_pages(pages))).where(
        F.col("reason").isNull())
    kept = kept.withColumn("vendor_id", strip("vendor_id")).withColumn("vendor_name", strip("vendor_name"))
    return kept.groupBy("vendor_id").agg(
        F.array_sort(F.collect_set("vendor_name")).alias("vendor_names"),
        F.count(F.lit(1)).alias("payments"),
        F.sum(amount("credit_amt_due")).cast("decimal(28,2)").alias("due"))


def amount_reconciliation_job(spark, root) -> DataFrame:
    """Each branch or material page's Total row against the sum of its payment rows.

    Both layouts come from one parse of the current detail pages.
    """
    pages, _ = _inputs(spark, root)
    current = latest_fetch(pages.where(F.col("url").contains(DETAIL_MARK)))
    parsed = store.checkpoint(parse_pages(current.where(is_branch(F.col("url")) | is_material(F.col("url"))),
                                          rows=True, links=False))
    cols = ["page_id", "row_idx", "fto_no", "ifsc_code", "credit_amt_due", "reason"]
    branch = validate.validate_branch(extract.branch_rows(parsed.where(is_branch(F.col("url"))))).select(*cols)
    material = validate.validate_material(
        extract.material_rows(parsed.where(is_material(F.col("url"))))).select(*cols)
    rows = branch.unionByName(material)
    is_total = F.col("ifsc_code").eqNullSafe("Total")
    per_page = rows.groupBy("page_id", "fto_no").agg(
        F.sum(F.when(F.col("reason").isNull(), amount("credit_amt_due"))).alias("rows_sum"),
        F.min_by(amount("credit_amt_due"), F.when(is_total, F.col("row_idx"))).alias("stated"),
        F.count_if(is_total).alias("_totals"))
    diff = (F.col("stated") - F.col("rows_sum")).cast("decimal(28,2)")
    return per_page.where(F.col("_totals") > 0).select(
        "page_id", "fto_no", F.col("rows_sum").cast("decimal(28,2)").alias("rows_sum"),
        F.col("stated").cast("decimal(18,2)").alias("stated"), diff.alias("diff"),
        (diff == 0).alias("matches"))
