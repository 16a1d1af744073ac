"""Loads that run more than once, in parts, or on days without new rows. All pages and orders are made up."""

import os
from datetime import datetime

import pytest
from pages import STATUS_URL, overview_values, status_page, wage_row

from payledger.plans import discovery, ledger_load
from payledger.sinks import store
from payledger.streaming import ingest

PAGES = "page_id long, url string, html string, fetched_at timestamp, server string"
QUEUE = "fto_no string, done int, fto_type string"
ORDERS = ["AB33_1FTO_1", "AB33_1FTO_2", "AB33_1FTO_3"]


@pytest.fixture()
def pages(spark):
    rows = []
    for n, order in enumerate(ORDERS):
        kind = "Material" if n == 2 else "Wage"
        html = status_page(overview_values(order, kind), [wage_row(f"R{n}a"), wage_row(f"R{n}b")])
        rows.append((n, STATUS_URL.format(fto=order), html, datetime(2021, 1, 1 + n), "s1"))
    return spark.createDataFrame(rows, PAGES)


def queue(spark, *orders, done=0):
    return spark.createDataFrame([(o, done, None) for o in orders], QUEUE)


def references(spark, target):
    return sorted(r.transact_ref_no for r in spark.read.parquet(f"{target}/transactions").collect())


def test_loads_of_different_queues_add_up_and_repeats_change_nothing(spark, pages, scratch):
    for order in (ORDERS[0], ORDERS[1], ORDERS[0], ORDERS[1]):
        ledger_load.load_main_ledger(spark, queue(spark, order), pages, scratch)
    assert references(spark, scratch) == ["R0a", "R0b", "R1a", "R1b"]


def test_recorded_months_keep_their_rows(spark, scratch):
    def rows(*refs):
        return spark.createDataFrame([(r, i, 0, datetime(2021, 1 + i, 5)) for i, r in enumerate(refs)],
                                     "transact_ref_no string, page_id long, row_idx int, fetched_at timestamp")
    table = f"{scratch}/by_month"
    ledger_load.append_transactions(spark, rows("a"), table)
    got = ledger_load.append_transactions(spark, rows("changed", "b"), table)
    assert sorted((r.transact_ref_no, r.batch_id) for r in got.collect()) == [("a", "2021-01"), ("b", "2021-02")]


def test_daily_run_goes_on_from_its_own_queue(spark, pages, scratch):
    objects = spark.createDataFrame([], "object_key string, last_modified timestamp, size_bytes long, content string")
    finished = queue(spark, ORDERS[2], done=1)  # its type is still to be learned
    first = ledger_load.daily_run(spark, queue(spark, ORDERS[0]).union(finished), pages, objects, scratch)
    assert sorted(map(tuple, first.collect())) == [(ORDERS[0], 1, "Wage"), (ORDERS[2], 1, "Material")]
    # The given queue still calls the first order pending; the run knows better.
    assert ledger_load.queue_to_run(spark, queue(spark, *ORDERS[:2]), scratch).where("done = 0").collect()[0].fto_no == ORDERS[1]
    read = sorted(os.listdir(f"{scratch}/overviews"))
    second = ledger_load.daily_run(spark, queue(spark, *ORDERS[:2]), pages, objects, scratch)
    assert sorted(os.listdir(f"{scratch}/overviews")) == read  # no page is read for its type twice
    assert {r.fto_no: r.done for r in second.collect()} == dict.fromkeys(ORDERS, 1)
    assert references(spark, scratch) == ["R0a", "R0b", "R1a", "R1b"]


def test_stream_whose_first_batch_has_no_payment(spark, pages, scratch):
    source = f"{scratch}/arriving"
    other = spark.createDataFrame([(9, "https://mis.portal.example/other", "<p>", datetime(2021, 1, 1), None)], PAGES)
    other.coalesce(1).write.parquet(f"{source}/part=0")
    wanted = queue(spark, *ORDERS)
    got = ingest.ingest_pages(spark, source + "/*", wanted, f"{scratch}/ledger", f"{scratch}/ck", 1)
    assert got.count() == 0
    for n in range(3):
        pages.where(f"page_id = {n}").coalesce(1).write.parquet(f"{source}/part={n + 1}")
    got = ingest.ingest_pages(spark, source + "/*", wanted, f"{scratch}/ledger", f"{scratch}/ck", 1)
    assert sorted(r.transact_ref_no for r in got.collect()) == ["R0a", "R0b", "R1a", "R1b"]
    for table, rows in (("transactions", 4), ("banks", 1), ("wage_lists", 1), ("accounts", 1)):
        assert spark.read.parquet(f"{scratch}/ledger/{table}").count() == rows
    state = spark.read.parquet(store.current_path(spark, f"{scratch}/ledger/queue")).collect()
    assert sorted(map(tuple, state)) == [(ORDERS[0], 1, "Wage"), (ORDERS[1], 1, "Wage"), (ORDERS[2], 1, "Material")]


def test_stage_without_orders_reads_back_empty(spark, scratch):
    nothing = spark.createDataFrame([], "stage string, fto_no string, url string")
    assert discovery.write_stage_csv(spark, nothing, f"{scratch}/csv", ["sb", "pb"], f"{scratch}/staging").count() == 0
