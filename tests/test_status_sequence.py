"""Status changes and history compared with per-key windows over the same rows."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from payledger.operators.pages import distinct_fetches, is_status
from payledger.plans import reports
from payledger.sources.tables import pages as read_pages


def _rows(spark, root):
    pages = read_pages(spark, root)
    return pages, reports._first_per_fetch(reports.all_status_payments(pages))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_status_changes_match_windows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    pages, rows = _rows(spark, root)
    fetches = distinct_fetches(pages.where(is_status(F.col("url"))), ("page_id", "url", "fetched_at"))
    fetches = fetches.withColumn("seq", F.row_number().over(Window.partitionBy("url").orderBy("fetched_at", "page_id")))
    seq = rows.join(fetches, ["url", "page_id", "fetched_at"])
    w = Window.partitionBy("url", "transact_ref_no").orderBy("seq")
    paired = seq.select("url", "transact_ref_no", "page_id", "status", "seq", F.lag("seq").over(w).alias("prev_seq"),
                        F.lag("page_id").over(w).alias("old_page_id"), F.lag("status").over(w).alias("old_status"))
    want = paired.where((F.col("prev_seq") == F.col("seq") - 1) & ~F.col("status").eqNullSafe(F.col("old_status")))
    want = want.select("url", "transact_ref_no", "old_page_id", F.col("page_id").alias("new_page_id"),
                       "old_status", F.col("status").alias("new_status"))
    got = reports.payment_status_changes_job(spark, root)
    assert got.columns == want.columns
    assert _sorted(got) == _sorted(want)


def test_status_history_matches_windows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    _, rows = _rows(spark, root)
    per_ref = rows.groupBy("transact_ref_no", "fetched_at", "page_id").agg(F.first("status").alias("status"))
    w = Window.partitionBy("transact_ref_no").orderBy("fetched_at", "page_id")
    marked = per_ref.withColumn("_prev", F.lag("status").over(w)).withColumn("_n", F.row_number().over(w))
    starts = marked.where((F.col("_n") == 1) | ~F.col("status").eqNullSafe(F.col("_prev")))
    want = starts.select("transact_ref_no", "status", F.col("fetched_at").alias("valid_from"),
                         F.lead("fetched_at").over(w).alias("valid_to"))
    want = want.withColumn("is_current", F.col("valid_to").isNull())
    got = reports.payment_status_history_job(spark, root)
    assert got.columns == want.columns
    assert _sorted(got) == _sorted(want)
