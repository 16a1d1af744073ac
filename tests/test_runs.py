"""Daily runs, the stage run and the fetch plan over a few fetch days. All pages and orders are made up."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pages import STATUS_URL, overview_values, status_page, wage_row
from test_discovery_jobs import LIST, PAGES, REPORT, order_href, table

from payledger.plans import runs
from payledger.sinks import store

PAID, LATE, GOODS, BARE, DONE, LOST = (f"CH3316016_0{n}0420FTO_{n}" for n in range(1, 7))
QUEUE = "fto_no string, done int, fto_type string"


def day(n, hour=0):
    return datetime(2021, 1, n, hour)


def page(order, *rows, kind="Wage"):
    return STATUS_URL.format(fto=order), status_page(overview_values(order, kind), rows)


@pytest.fixture(scope="module")
def pages(spark):
    no_overview = "<table><tr><td>busy</td></tr></table>"
    cut = page(PAID)[1].split("<td>Payment Mode")[0]
    rows = [
        (1, STATUS_URL.format(fto=PAID), no_overview, day(1)),
        (2, *page(PAID, wage_row("early")), day(2, 1)),
        (3, *page(PAID, wage_row("a"), wage_row("b"), wage_row("bad", "30/02/2021")), day(2, 5)),  # the day's latest
        (4, *page(PAID, wage_row("too late")), day(4)),
        (5, STATUS_URL.format(fto=LATE), cut, day(2)),
        (6, *page(LATE, wage_row("c", status="Pending", amount="1,000.50"), wage_row("d", status="")), day(4)),
        (7, *page(GOODS, wage_row("goods"), kind="Material"), day(1)),
        (8, *page(BARE), day(1)), (9, *page(BARE), day(4)),
        (10, *page(DONE, wage_row("done")), day(1)),
        (11, "https://mis.portal.example/other.aspx", "<p>", day(3)),
    ]
    rows += [rows[2]]  # stored twice
    return spark.createDataFrame([(*r, "s1") for r in rows], PAGES)


@pytest.fixture(scope="module")
def queue(spark):
    return spark.createDataFrame([(PAID, 0, None), (PAID, None, None), (LATE, 0, None), (GOODS, 0, None), (BARE, 0, None),
                                  (DONE, 0, None), (DONE, 1, "Wage"), (LOST, 0, None), ("unknown", None, None)], QUEUE)


def test_each_run_goes_on_from_the_queue_of_the_last_one(spark, queue, pages, scratch):
    want = sorted([
        (PAID, 1, 2, date(2021, 1, 2), 3, 2), (LATE, 1, 2, date(2021, 1, 4), 6, 2), (GOODS, 1, 1, date(2021, 1, 1), 7, 0),
        (BARE, 0, 2, None, None, None), (DONE, 1, 0, None, None, None), (LOST, 0, 0, None, None, None), ("unknown", None, 0, None, None, None)])
    got = runs.replay_days(spark, queue, pages, scratch)
    assert sorted(map(tuple, got.collect())) == want
    loaded = spark.read.parquet(f"{scratch}/transactions").collect()
    assert sorted((str(r.run_date), r.transact_ref_no) for r in loaded) == [
        ("2021-01-02", "a"), ("2021-01-02", "b"), ("2021-01-04", "c"), ("2021-01-04", "d")]
    assert store.versions(spark, f"{scratch}/queue") == [2021010100, 2021010200, 2021010300, 2021010400]
    finished = [{r.fto_no for r in spark.read.parquet(f"{scratch}/queue/v=2021010{n}00").where("done = 1").collect()} for n in range(1, 5)]
    assert finished == [{DONE, GOODS}, {DONE, GOODS, PAID}, {DONE, GOODS, PAID}, {DONE, GOODS, PAID, LATE}]


def test_a_run_that_broke_off_is_written_again(spark, queue, pages, scratch):
    os.makedirs(f"{scratch}/queue/v=2021010200/_temporary")  # what a lost run leaves
    runs.replay_days(spark, queue, pages, scratch)
    assert store.versions(spark, f"{scratch}/queue") == [2021010100, 2021010201, 2021010300, 2021010400]
    assert spark.read.parquet(f"{scratch}/queue/v=2021010201").where("done = 1").count() == 3


def files(folder):
    """Data files with the time they were written."""
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names if "_SUCCESS" not in name}


def test_replaying_again_writes_nothing(spark, queue, pages, scratch):
    first = sorted(map(tuple, runs.replay_days(spark, queue, pages, scratch).collect()))
    written = files(scratch)
    assert sorted(map(tuple, runs.replay_days(spark, queue, pages, scratch).collect())) == first
    assert files(scratch) == written


def test_a_new_day_is_added_to_the_recorded_ones(spark, queue, pages, scratch):
    runs.replay_days(spark, queue, pages.where("fetched_at < '2021-01-03'"), scratch)
    written = files(scratch)
    runs.replay_days(spark, queue, pages, scratch)
    assert written.items() < files(scratch).items()
    assert spark.read.parquet(f"{scratch}/transactions").count() == 4


def test_figures_of_each_day(queue, pages):
    # The queue's pending rows name the finished order too, so its page counts.
    got = sorted(map(tuple, runs.wage_load_summary(queue, pages).collect()))
    assert got == [(date(2021, 1, 1), 4, 1, 0, 1, 2), (date(2021, 1, 2), 2, 0, 1, 2, 2), (date(2021, 1, 3), 0, 0, 0, 0, 0),
                   (date(2021, 1, 4), 3, 0, 0, 3, 3)]


def test_what_to_fetch_next(spark, queue, pages):
    listed = spark.createDataFrame([(f" {LATE} ",), ("",), (None,), ("CH3316016_090420FTO_9",)], "fto_no string")
    latest = pages.where("page_id not in (4, 9)").unionByName(spark.createDataFrame(
        [(20, STATUS_URL.format(fto=BARE), "<p>", day(9), "s1")], PAGES))
    plan = runs.refetch_plan(queue.select("fto_no").unionByName(listed), latest).collect()
    assert sorted((r.fto_no, r.reason, r.last_fetch, r.undecided, r.amount) for r in plan) == sorted([
        (LATE, "undecided", day(4), 2, Decimal("2141.00")), (BARE, "unreadable", day(9), 0, None), (LOST, "missing", None, 0, None),
        ("unknown", "missing", None, 0, None), ("CH3316016_090420FTO_9", "missing", None, 0, None)])
    empty = runs.refetch_plan(spark.createDataFrame([(BARE,)], "fto_no string"), pages).collect()
    assert [(r.reason, r.last_fetch) for r in empty] == [("empty", day(4))]


def test_urls_to_fetch_read_back_as_seed_files(spark):
    from payledger.sources.seeds import scan_url_json

    urls = spark.createDataFrame([(f'u"{i}',) for i in range(25)], "url string")
    seeds = runs.as_seed_files(urls, "refetch", per_file=10)
    assert sorted(r.url for r in scan_url_json(seeds).collect()) == sorted(f'u"{i}' for i in range(25))


def test_stage_run_feeds_the_queue_and_repeats_without_change(spark, scratch):
    lists = [(1, REPORT, table((LIST.format("sb"), "2"), (LIST.format("pb"), "1"), (LIST.format("zz"), "0")), day(1)),
             (2, LIST.format("sb"), table((order_href(PAID), "1"), (order_href(LATE), "2")), day(1)),
             (3, LIST.format("pb"), table((order_href(PAID), "1")), day(2)),
             (4, *page(LATE, wage_row("a"), kind="Material"), day(1))]
    pages = spark.createDataFrame([(*r, "s1") for r in lists], PAGES)
    stages = spark.createDataFrame([("sb", 1), ("pb", 2), ("zz", 3)], "stage string, run_order int")
    queue = spark.createDataFrame([(PAID, 0, "Wage"), (PAID, 1, "Goods"), (DONE, None, None)], QUEUE)
    first = runs.stage_queue_run(spark, queue, pages, stages, scratch)
    assert sorted(map(tuple, first.collect())) == sorted([
        (PAID, 1, "Goods", "pb", False), (LATE, 0, "Material", "sb", True), (DONE, None, None, None, False)])
    alerts = spark.read.parquet(f"{scratch}/alerts").collect()
    assert [(r.code, r.params) for r in alerts] == [("2", {"stage": "zz"})]
    progress = spark.read.parquet(store.current_path(spark, f"{scratch}/stage_run_progress")).first()
    assert (progress.total, progress.done, progress.pending, progress.unknown) == (3, 1, 1, 1)
    second = runs.stage_queue_run(spark, first.select("fto_no", "done", "fto_type"), pages, stages, scratch)
    assert sorted(map(tuple, second.collect())) == sorted((*r[:4], False) for r in first.collect())
