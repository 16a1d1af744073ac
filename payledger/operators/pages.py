"""Choosing which stored fetches a job reads.

The page table is append-only: the same url is fetched again over time,
some rows are stored twice whole, and rows can arrive late (page_id order
differs from fetched_at order). Jobs read either every distinct fetch or
the current fetch of each url.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Url markers of the portal's page kinds.
REPORT_MARK = "FTOReport.aspx"          # per-block report, one link per stage
LIST_MARK = "fto_sign_detail.aspx"      # list of orders at one stage
STATUS_MARK = "fto_status_dtl.aspx"     # order status: overview and wage rows
DETAIL_MARK = "fto_trasction_dtl.aspx"  # branch (flg=W) or material (flg=M) rows

PAGE_COLUMNS = ("page_id", "url", "html", "fetched_at", "server")
# What a parse for links needs: no server, so the scan does not read it.
LINK_COLUMNS = ("page_id", "url", "html", "fetched_at")


def is_report(url: Column) -> Column:
    return url.contains(REPORT_MARK)


def is_list(url: Column) -> Column:
    return url.contains(LIST_MARK)


def is_status(url: Column) -> Column:
    return url.contains(STATUS_MARK)


def is_branch(url: Column) -> Column:
    return url.contains(DETAIL_MARK) & url.contains("flg=W")


def is_material(url: Column) -> Column:
    return url.contains(DETAIL_MARK) & url.contains("flg=M")


def latest_fetch(pages: DataFrame, columns=PAGE_COLUMNS, key: str = "url") -> DataFrame:
    """The current fetch of each url: latest fetched_at, ties to the larger page_id.

    ``key`` names the column that identifies a page (the url by default).

    Written as an aggregate rather than a ranking window: the partial
    aggregate collapses repeated fetches of a url (and whole-row copies)
    on the map side, so a url fetched very often, or a page stored many
    times, never lands in one task.
    """
    cols = list(columns) + ([key] if key not in columns else [])
    others = [c for c in cols if c != key]
    picked = F.max_by(F.struct(*others), F.struct("fetched_at", "page_id")).alias("p")
    return pages.select(*cols).groupBy(key).agg(picked).select(key, "p.*")


def distinct_fetches(pages: DataFrame, columns=PAGE_COLUMNS) -> DataFrame:
    """Every fetch once: rows equal in page_id are copies of one fetch."""
    others = [c for c in columns if c != "page_id"]
    return (pages.select(*columns).groupBy("page_id")
            .agg(F.first(F.struct(*others)).alias("p")).select("page_id", "p.*"))
