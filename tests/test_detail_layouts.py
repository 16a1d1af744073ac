import datetime

from pyspark.sql import functions as F

from payledger.operators import extract, validate
from payledger.operators.html import parse_pages
from tests import pages as P


def _branch_cells(ref="1111111111NRG22222222222222222", ifsc="BANK1", wl="WL1", date="5/4/2020"):
    return ["1", "UMO", "CH-1", ref, date, "app", wl, "holder", "B1", ifsc, "10", "10",
            "PROCESSED", "", "Y", "UTR", "&nbsp;"]


def test_branch_rows_from_document_row_four_and_rules(spark):
    rows = [_branch_cells(), _branch_cells(ifsc="Total"), _branch_cells(wl=""),
            _branch_cells(ref="1111111111NRG2222222222222222"), _branch_cells(ref="x1111111111NRG222222222222222223"),
            _branch_cells(date="30/02/2021")]
    html = P.detail_page(rows)
    pages = spark.createDataFrame([(7, P.DETAIL_URL.format(flg="W", fto="CH3316016_010120FTO_5", digest="d"), html,
                                    datetime.datetime(2021, 1, 1), "s")],
                                  "page_id long, url string, html string, fetched_at timestamp, server string")
    out = validate.validate_branch(extract.branch_rows(parse_pages(pages))).orderBy("row_idx").collect()
    assert [r.row_idx for r in out] == [4, 5, 6, 7, 8, 9, 10, 11]
    assert [r.reason for r in out] == ["null_block_name", "no_wage_list", None, "total_row", "no_wage_list",
                                       "bad_reference", None, "bad_date"]
    assert out[2].fto_no == "CH3316016_010120FTO_5" and out[2].acc_no == "" and out[2].rejection_reason == "\xa0".strip()


def test_material_rules(spark):
    base = ["1", "UMO", "R", "1/1/2020", "Vendor", "V1", "VCH", "holder", "B", "IFSC", "1,000.00", "0", "", "", "N", "", ""]
    rows = [base, [base[0], ""] + base[2:], base[:9] + ["Total"] + base[10:], base[:9] + ["&nbsp;"] + base[10:]]
    html = P.detail_page(rows)
    pages = spark.createDataFrame([(8, "u?flg=M&fto_no=CH1FTO_2&source=x", html, datetime.datetime(2021, 1, 1), None)],
                                  "page_id long, url string, html string, fetched_at timestamp, server string")
    out = validate.validate_material(extract.material_rows(parse_pages(pages))).orderBy("row_idx").collect()
    # Row 4 holds only th cells; row 5 is the label row (its ifsc cell is missing).
    assert [r.reason for r in out] == ["no_block_name", "null_ifsc", None, "no_block_name", "total_row", None]
    assert out[2].credit_amt_due == "1,000.00" and out[2].fto_no == "CH1FTO_2"


def test_fewer_tables_give_no_rows(spark):
    pages = spark.createDataFrame([(9, "u", "<table><tr><td>a</td></tr></table><tr><td>x</td></tr>" * 3,
                                    datetime.datetime(2021, 1, 1), None)],
                                  "page_id long, url string, html string, fetched_at timestamp, server string")
    parsed = parse_pages(pages)
    assert extract.branch_rows(parsed).count() == 2  # three tables; document rows 4 and 5 (one outside a table)
    assert extract.detail_rows(parsed, extract.BRANCH_CELLS, 4).count() == 0
