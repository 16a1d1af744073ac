"""Cleaning and typing of extracted transaction rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions.parse import amount, dmy_date, dmy_date_error
from payledger.functions.text import strip, title_case
from payledger.functions.time import utc_date, utc_time

# Columns title-cased per layout; everything else is only stripped.
WAGE_TITLE_COLS = ("rejection_reason", "prmry_acc_holder_name", "app_name")
BRANCH_TITLE_COLS = ("block_name", "app_name", "status", "rejection_reason")
DATE_COLS = ("transact_date", "processed_date")
AMOUNT_COLS = ("credit_amt_due", "credit_amt_actual")

# Layout columns of a wage or branch transaction, in ledger order.
TXN_TEXT_COLS = (
    "block_name", "jcn", "transact_ref_no", "transact_date", "app_name",
    "prmry_acc_holder_name", "wage_list_no", "acc_no", "bank_code", "ifsc_code",
    "credit_amt_due", "credit_amt_actual", "status", "processed_date", "utr_no",
    "rejection_reason",
)
LEDGER_COLS = ("fto_no", "page_id", "row_idx") + TXN_TEXT_COLS + ("server", "scrape_date", "scrape_time")


def normalize_text(df: DataFrame, text_cols, title_cols=WAGE_TITLE_COLS) -> DataFrame:
    """Strip the given text columns and title-case the listed ones."""
    exprs = {}
    for c in text_cols:
        exprs[c] = title_case(strip(c)) if c in title_cols else strip(c)
    return df.withColumns(exprs)


def normalize_types(df: DataFrame, date_cols=DATE_COLS, amount_cols=AMOUNT_COLS) -> DataFrame:
    """Dates to date (blank is NULL), amounts to decimal(18,2); adds date_error."""
    err = F.lit(False)
    for c in date_cols:
        err = err | dmy_date_error(c)
    exprs = {c: dmy_date(c) for c in date_cols}
    exprs.update({c: amount(c) for c in amount_cols})
    return df.withColumn("date_error", err).withColumns(exprs)


def stamp_lineage(df: DataFrame) -> DataFrame:
    """scrape_date and scrape_time (HH:mm:ss, UTC) from the page's fetched_at.

    Taken from the stored fetch, never from the clock, so reruns agree.
    """
    return df.withColumns({
        "scrape_date": utc_date(df, "fetched_at"),
        "scrape_time": utc_time(df, "fetched_at"),
    })


def to_ledger(rows: DataFrame, title_cols) -> DataFrame:
    """Kept rows of a wage or branch layout in ledger form."""
    text_cols = [c for c in TXN_TEXT_COLS if c not in DATE_COLS + AMOUNT_COLS]
    out = normalize_text(rows, text_cols, title_cols)
    out = normalize_types(out)
    out = stamp_lineage(out)
    return out.select(*LEDGER_COLS, "fetched_at", "url")

