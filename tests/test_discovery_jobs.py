"""Stage discovery and link following over stored pages. All pages, orders and districts are made up."""

import json
from datetime import datetime

import pytest

from payledger.operators.extract import PORTAL_BASE
from payledger.plans import discovery

PAGES = "page_id long, url string, html string, fetched_at timestamp, server string"
REPORT = "https://mis.portal.example/payorders/FTO/FTOReport.aspx?page=d"
LIST = PORTAL_BASE + "fto_sign_detail.aspx?block_name=UMO&typ={}&page=b"
FIRST, SECOND, BROKEN = "CH3316016_010420FTO_1", "CH3316016_020420FTO_2", "CH3316016_030420FTO_3"
JAN_1, JAN_2 = datetime(2021, 1, 1), datetime(2021, 1, 2)


def order_href(order):
    return (f"fto_trasction_dtl.aspx?fto_no={order}&source=national&state_code=33&state_name=vanagiri"
            "&district_code=3316&district_name=KORANDA&block_code=3316016&block_name=UMO")


def table(*links):
    return "<table>" + "".join(f"<tr><td><a href='{href}'>{text}</a></td></tr>" for href, text in links) + "</table>"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("discovery"))
    district = "fto_sign_detail.aspx?district_name={}&typ=sb&page=d"
    rows = [
        (1, REPORT, table((LIST.format("sb"), "3"), (LIST.format("pb"), " 1,002 "), (LIST.format("zz"), "4"),
                          (district.format("KORANDA"), "5"), (district.format("OTHER"), "6")), JAN_1, "s1"),
        (2, LIST.format("sb"), table((order_href(FIRST), "1"), (order_href(SECOND), "2"), ("help.aspx", "?"),
                                     (f"fto_trasction_dtl.aspx?fto_no={BROKEN}&source=national", "3")), JAN_1, "s1"),
        (3, LIST.format("pb"), table((order_href(SECOND), "1")), JAN_1, "s1"),
        (4, LIST.format("pb"), table((order_href(FIRST), "1")), JAN_2, "s1"),
    ]
    spark.createDataFrame(rows, PAGES).write.parquet(f"{folder}/fto_pages.parquet")
    spark.createDataFrame([("sb", 1), ("pb", 2), ("zz", 3)], "stage string, run_order int").write.parquet(f"{folder}/fto_stages.parquet")
    return folder


def rows_of(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=repr)


def test_kept_orders_come_from_the_current_list_of_each_stage(spark, root):
    kept = discovery.stage_discovery_job(spark, root)
    assert rows_of(kept, "stage", "fto_no", "district_code", "transact_date") == [
        ("pb", FIRST, "3316", "010420"), ("sb", FIRST, "3316", "010420"), ("sb", SECOND, "3316", "020420")]


def test_order_links_without_geography_codes_are_rejected(spark, root):
    checked = discovery.validate_fto_index_job(spark, root).where("reason is not null")
    assert rows_of(checked, "stage", "fto_no", "reason") == [("sb", BROKEN, "pattern_miss")]
    fields = discovery.extract_fto_index_job(spark, root)
    assert rows_of(fields.where("page_id = 2"), "fto_no", "block_code", "ok") == [
        (FIRST, "3316016", True), (SECOND, "3316016", True), (BROKEN, None, False)]


def test_a_stage_whose_lists_name_no_order_is_empty(spark, root):
    assert rows_of(discovery.find_empty_stages_job(spark, root), "stage", "run_order") == [("zz", 3)]


def test_an_order_is_at_the_stage_of_its_latest_list(spark, root):
    assert rows_of(discovery.fto_current_stage_job(spark, root), "fto_no", "stage", "stages") == [
        (FIRST, "pb", 2), (SECOND, "sb", 1)]


def test_report_cells_are_compared_with_the_linked_lists(spark, root):
    counts = discovery.report_vs_list_counts_job(spark, root)
    assert rows_of(counts, "stage", "stated", "listed", "matches") == [
        ("pb", 1002, 1, False), ("sb", 3, 3, True), ("zz", 4, None, None)]


def test_district_links_name_the_district(spark, root):
    found = discovery.filter_district_links_job(spark, root).collect()
    assert [(r.stage, "district_name=KORANDA" in r.href) for r in found] == [("sb", True)]


def test_order_links_are_made_absolute(spark, root):
    found = discovery.filter_fto_links_job(spark, root)
    assert rows_of(found.where("page_id = 4"), "url") == [(PORTAL_BASE + order_href(FIRST),)]
    assert rows_of(found.groupBy("page_id").count(), "page_id", "count") == [(2, 3), (4, 1)]


def seed_file(spark, *urls):
    return spark.createDataFrame([(1, "a.json", "json", json.dumps(urls))], "file_id long, file_name string, format string, content string")
