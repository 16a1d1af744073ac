"""Records from parsed pages.

All functions take the output of :func:`payledger.operators.html.parse_pages`
(one row per page with a ``doc`` struct) and return flat rows. They are
pure column expressions over the parsed arrays: choosing a table is a
range test on document row numbers, a cell is ``try_element_at`` on the
cell array, so the work stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.functions.parse import STATUS_FTO_PATTERN, DETAIL_FTO_PATTERN, capture
from payledger.functions.text import WHITESPACE, strip

# Prefix the portal puts before relative order links (plain concatenation).
PORTAL_BASE = "https://mis.portal.example/payorders/FTO/"

# Cell positions (1-based) of each transaction layout.
WAGE_CELLS = (
    ("block_name", 1), ("jcn", 2), ("transact_ref_no", 3), ("transact_date", 4),
    ("app_name", 5), ("prmry_acc_holder_name", 6), ("wage_list_no", 7), ("acc_no", 8),
    ("bank_code", 9), ("ifsc_code", 10), ("credit_amt_due", 11), ("credit_amt_actual", 12),
    ("status", 13), ("processed_date", 14), ("utr_no", 15), ("rejection_reason", 16),
)
BRANCH_CELLS = (
    ("block_name", 2), ("jcn", 3), ("transact_ref_no", 4), ("transact_date", 5),
    ("app_name", 6), ("wage_list_no", 7), ("prmry_acc_holder_name", 8), ("acc_no", None),
    ("bank_code", 9), ("ifsc_code", 10), ("credit_amt_due", 11), ("credit_amt_actual", 12),
    ("status", 13), ("processed_date", 14), ("utr_no", 16), ("rejection_reason", 17),
)
MATERIAL_CELLS = (
    ("sr_no", 1), ("block_name", 2), ("transact_ref_no", 3), ("transact_date", 4),
    ("vendor_name", 5), ("vendor_id", 6), ("voucher_no", 7), ("prmry_acc_holder_name", 8),
    ("bank_code", 9), ("ifsc_code", 10), ("credit_amt_due", 11), ("credit_amt_actual", 12),
    ("status", 13), ("processed_date", 14), ("utr_no", 16), ("rejection_reason", 17),
)

# Overview values of a status page, in page order.
OVERVIEW_FIELDS = (
    "state", "district", "block_name", "fto_type", "fto_no", "pay_mode",
    "acc_signed_dt", "po_signed_dt", "acc_signed_dt_p2w", "po_signed_dt_p2w",
    "cr_processed_dt", "cr_processed_dt_P",
)
OVERVIEW_TABLE = 3   # 0-based table holding label/value pairs
WAGE_TABLE = 4       # 0-based table holding the wage rows
DETAIL_FIRST_ROW = 4  # branch and material rows start at this document row


def _table(idx: int) -> Column:
    return F.try_element_at(F.col("doc.tables"), F.lit(idx + 1))


def _rows_in(table: Column) -> Column:
    return F.filter(
        F.col("doc.rows"),
        lambda r: (r["doc_row_idx"] >= table["first_row"]) & (r["doc_row_idx"] < table["end_row"]))


def table_rows(parsed: DataFrame) -> DataFrame:
    """Every tr: table_idx, row_idx, doc_row_idx and its cells, text as written."""
    return (parsed.select("page_id", F.inline("doc.rows"))
            .select("page_id", "table_idx", "row_idx", "doc_row_idx", "cells"))


def links(parsed: DataFrame, carry=()) -> DataFrame:
    """Every anchor with an href, pos being its 0-based order in the page."""
    return (parsed.select("page_id", *carry, F.inline("doc.links"))
            .select("page_id", *carry, "pos", "href", "text"))


def last_table_links(parsed: DataFrame, base: str = PORTAL_BASE, carry=()) -> DataFrame:
    """Anchors inside the page's last table, nested tables included.

    pos numbers them from 0 in document order within that table; url is
    ``base`` followed by the href as written. Pages without a table give none.
    ``carry`` names page columns to keep on each link row.
    """
    last = F.try_element_at(F.col("doc.tables"), F.col("doc.ntables"))
    inside = F.filter(
        F.col("doc.links"),
        lambda a: (a["pos"] >= last["first_link"]) & (a["pos"] < last["end_link"]))
    return (parsed.where(F.col("doc.ntables") > 0)
            .select("page_id", *carry, F.posexplode(inside).alias("pos", "a"))
            .select("page_id", *carry, F.col("pos").cast("int").alias("pos"),
                    F.col("a.href").alias("href"),
                    F.concat(F.lit(base), F.col("a.href")).alias("url")))


def overview(parsed: DataFrame) -> DataFrame:
    """The twelve label/value pairs of a status page, with a reject reason.

    Text nodes under the rows of table 3 are stripped, blanks dropped and
    every second one kept (the values); a blank value therefore shifts the
    later ones, as the portal's layout implies. ``overview_reason`` is
    ``no_table`` without table 3, ``short_overview`` with fewer than twelve
    values, else NULL; ``overview_found`` counts the values of the table. state,
    district and pay_mode are title-cased.

    The parsed document is replaced by ``wage_table_rows``: the rows of
    table 4 (nested rows included) of pages that yield wage rows, i.e. whose
    overview parses and whose type is not exactly ``Material``.
    """
    from payledger.functions.text import title_case

    table = _table(OVERVIEW_TABLE)
    texts = F.flatten(F.transform(_rows_in(table), lambda r: r["texts"]))
    tokens = F.filter(F.transform(texts, lambda x: F.btrim(x, F.lit(WHITESPACE))), lambda x: x != "")
    values = F.filter(tokens, lambda x, i: (i % 2) == 1)
    staged = parsed.withColumn("_vals", values).withColumn("_t", table)
    reason = (F.when(F.col("_t").isNull(), "no_table")
              .when(F.size("_vals") < len(OVERVIEW_FIELDS), "short_overview"))
    cols = []
    for i, name in enumerate(OVERVIEW_FIELDS):
        v = F.try_element_at(F.col("_vals"), F.lit(i + 1))
        if name in ("state", "district", "pay_mode"):
            v = title_case(v)
        cols.append(F.when(reason.isNull(), v).alias(f"ov_{name}"))
    yields = reason.isNull() & ~F.try_element_at(F.col("_vals"), F.lit(4)).eqNullSafe("Material")
    wage_table = F.when(yields, _rows_in(_table(WAGE_TABLE))).alias("wage_table_rows")
    keep = [c for c in parsed.columns if c != "doc"]
    found = F.when(F.col("_t").isNull(), 0).otherwise(F.size("_vals")).alias("overview_found")
    return staged.select(*keep, reason.alias("overview_reason"), found, *cols, wage_table)


def wage_rows(with_overview: DataFrame) -> DataFrame:
    """Raw wage rows of status pages: every row of table 4, cells 1 to 16, unstripped.

    Pages whose overview is rejected, or whose order type is exactly
    ``Material``, give none. fto_no comes from the url.
    """
    exploded = with_overview.select("page_id", "url", "fetched_at", "server",
                                    F.explode("wage_table_rows").alias("r"))
    cells = [F.try_element_at(F.col("r.cells"), F.lit(pos)).alias(name) for name, pos in WAGE_CELLS]
    return exploded.select(
        "page_id", F.col("r.doc_row_idx").alias("row_idx"),
        capture(F.col("url"), STATUS_FTO_PATTERN).alias("fto_no"),
        *cells, "url", "fetched_at", "server")


def detail_rows(parsed: DataFrame, layout, min_tables: int) -> DataFrame:
    """Branch or material rows: every document row from number 4 on, stripped.

    Pages with fewer than ``min_tables`` tables give none; a missing cell
    is NULL and a layout position of None gives ''. fto_no comes from the url.
    """
    rows = F.filter(F.col("doc.rows"), lambda r: r["doc_row_idx"] >= DETAIL_FIRST_ROW)
    exploded = (parsed.where(F.col("doc.ntables") >= min_tables)
                .select("page_id", "url", "fetched_at", "server", F.explode(rows).alias("r")))
    cells = []
    for name, pos in layout:
        if pos is None:
            cells.append(F.lit("").alias(name))
        else:
            cells.append(strip(F.try_element_at(F.col("r.cells"), F.lit(pos))).alias(name))
    return exploded.select(
        "page_id", F.col("r.doc_row_idx").alias("row_idx"),
        capture(F.col("url"), DETAIL_FTO_PATTERN).alias("fto_no"),
        *cells, "url", "fetched_at", "server")


def branch_rows(parsed: DataFrame) -> DataFrame:
    """Wage rows of branch pages (at least three tables)."""
    return detail_rows(parsed, BRANCH_CELLS, 3)


def material_rows(parsed: DataFrame) -> DataFrame:
    """Vendor rows of material pages (at least two tables)."""
    return detail_rows(parsed, MATERIAL_CELLS, 2)


# Patterns of an order link: order number, geography codes and date token.
INDEX_PATTERNS = (
    ("fto_no", r"fto_no=(.+)&source"),
    ("state_code", r"state_code=(.+)&state_name"),
    ("district_code", r"district_code=(.+)&district_name"),
    ("block_code", r"block_code=(.+)&block_name"),
    ("transact_date", r"fto_no=CH\d{7}_(.{6})"),
)


def fto_index_fields(url: Column) -> list[Column]:
    """Order number, codes and date token of an order link; ok is false on any miss."""
    cols = [capture(url, pattern).alias(name) for name, pattern in INDEX_PATTERNS]
    ok = F.lit(True)
    for _, pattern in INDEX_PATTERNS:
        ok = ok & url.rlike(pattern)
    return cols + [F.coalesce(ok, F.lit(False)).alias("ok")]
