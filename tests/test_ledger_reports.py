"""Ledger tables, exports and reports of one small store, with the values they must have. All pages, orders and people are made up."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pages import DETAIL_URL, STATUS_URL, detail_page, overview_values, status_page, wage_row
from test_discovery_jobs import LIST, PAGES, REPORT, order_href, rows_of, seed_file, table

from payledger.operators.extract import PORTAL_BASE
from payledger.plans import alerts, ledger_load, reports, tracking, wage
from payledger.sinks import store

ONE, TWO, AWAY = "CH3316016_010420FTO_1", "CH3316016_020420FTO_2", "CH3316099_030420FTO_3"
JAN_1, JAN_2 = datetime(2021, 1, 1), datetime(2021, 1, 2)


def reference(n):
    return f"{n:010d}NRG{n:017d}"


def paid(n, when, status, card="CH-1", bank="B1", holder="asha", amount="10.00", processed="12/03/2021"):
    row = wage_row(reference(n), when, status=status, amount=amount)
    row[1], row[5], row[8], row[13] = card, holder, bank, processed
    return row


def branch_row(n, wage_list, bank, status="PROCESSED", amount="10.00"):
    return [n, "UMO", "CH-1", reference(n), "05/04/2020", "asha", wage_list, "asha", bank, "BANK0000001", amount, amount, status, "12/4/2020", "", "U", ""]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    status = lambda page_id, order, rows, when: (page_id, STATUS_URL.format(fto=order), status_page(overview_values(order), rows), when, "s1")
    detail = lambda order, digest: DETAIL_URL.format(flg="W", fto=order, digest=digest)
    sb = table((order_href(ONE), "1"), (order_href(TWO), "2"), (order_href(ONE), "again"))
    rows = [
        (1, REPORT, table((LIST.format("sb"), "2"), (LIST.format("pb"), "1")), JAN_1, "s1"), (2, LIST.format("sb"), sb, JAN_1, "s1"),
        (3, LIST.format("pb"), table((order_href(ONE), "1")), JAN_1, "s1"),
        (4, PORTAL_BASE + "seed.aspx", table((detail(ONE, "a").removeprefix(PORTAL_BASE), "1"), (detail(TWO, "a").removeprefix(PORTAL_BASE), "2")), JAN_1, "s1"),
        status(10, ONE, [paid(1, "01/03/2021", "Processed"), paid(2, "28/02/2021", "rejected", bank="B2", holder="other"), paid(3, "31/03/2021", "Pending", "CH-2", amount="", processed="")], JAN_1),
        status(11, AWAY, [paid(4, "02/03/2021", "REJECTED", processed="05/03/2021")], JAN_2),
        (20, detail(ONE, "b"), detail_page([branch_row(1, "WL1", "B1", amount="11.00"), branch_row(5, "WL2", "B9")]), JAN_1, "s1"),
        (21, detail(TWO, "b"), detail_page([branch_row(2, "WL1", "B2", "Rejected")]), JAN_2, "s1"),
    ]
    spark.createDataFrame(rows, PAGES).write.parquet(f"{folder}/fto_pages.parquet")
    spark.createDataFrame([("sb", 1), ("pb", 2)], "stage string, run_order int").write.parquet(f"{folder}/fto_stages.parquet")
    spark.createDataFrame([(ONE, 0, None), (ONE, 0, "Wage"), (AWAY, 0, None), (TWO, 1, None), ("never fetched", 0, None)],
                          "fto_no string, done int, fto_type string").write.parquet(f"{folder}/fto_queue.parquet")
    seed_file(spark, PORTAL_BASE + "seed.aspx").write.parquet(f"{folder}/seed_files.parquet")
    return folder


def test_block_summary(spark, root):
    got = {r.block_code: r.asDict() for r in reports.block_summary_job(spark, root).collect()}
    shown = {block: {k: v for k, v in row.items() if v and k != "block_code"} for block, row in got.items()}
    assert shown == {
        "3316016": {"total_fto": 2, "fto_sent_bank": 2, "fto_processed_bank": 1, "transact_processed": 1, "transact_rejected": 1, "transact_total": 3},
        "3316099": {"transact_rejected": 1, "transact_total": 1}}


def test_export_has_the_first_bank_and_holder_of_each_key(spark, root):
    got = ledger_load.export_transactions_job(spark, root)
    assert rows_of(got, "transact_ref_no", "transact_date", "bank_code", "jcn", "prmry_acc_holder_name", "credit_amt_due") == sorted([
        (reference(1), date(2021, 3, 1), "B1", "CH-1", "Asha", Decimal("10.00")), (reference(3), date(2021, 3, 31), "B1", "CH-2", "Asha", None),
        (reference(4), date(2021, 3, 2), "B1", "CH-1", "Asha", Decimal("10.00"))])


def test_transactions_meet_each_queue_row_of_their_order(spark, root):
    got = tracking.join_queue_transactions_job(spark, root)
    assert rows_of(got.groupBy("fto_no", "done", "fto_type").count(), "fto_no", "done", "fto_type", "count") == sorted([
        (ONE, 0, None, 3), (ONE, 0, "Wage", 3), (AWAY, 0, None, 1)], key=repr)


def test_ledgers_are_compared_by_reference(spark, root):
    got = reports.compare_main_alt_ledgers_job(spark, root)
    assert rows_of(got, "transact_ref_no", "side", "main_due", "alt_due") == sorted([
        (reference(1), "both", Decimal("10.00"), Decimal("11.00")), (reference(3), "main_only", None, None),
        (reference(4), "main_only", Decimal("10.00"), None), (reference(5), "alt_only", None, Decimal("10.00"))], key=repr)


def test_pending_orders_with_their_payments(spark, root):
    assert rows_of(reports.pending_wage_payments_job(spark, root), "fto_no", "payments", "due_total", "rejected") == [
        (ONE, 3, Decimal("20.00"), 1), (AWAY, 1, Decimal("10.00"), 1)]


def test_delays_and_workers_of_a_block(spark, root):
    delays = reports.payment_delay_quantiles_job(spark, root)
    assert rows_of(delays, "block_name", "n", "p25", "p50", "p75") == [("UMO", 3, 3, 11, 12)]
    assert rows_of(reports.distinct_workers_approx_job(spark, root), "block_name", "workers", "payments") == [("UMO", 2, 4)]


def test_rejects_are_counted_by_step_and_reason(spark, root):
    assert rows_of(wage.reject_summary_job(spark, root), "step", "reason", "rows") == [("fetch", "missing_page", 1), ("validate", "null_block_name", 2)]


def test_alerts_on_days_in_a_row(spark):
    def event(n, when, code="2", params=None):
        return n, when, code, params

    sb = {"stage": "sb"}
    events = [event(1, datetime(2020, 12, 31, 23), params=sb), event(2, datetime(2021, 1, 1), params=sb), event(3, datetime(2021, 1, 1, 5), params=sb),
              event(3, datetime(2021, 1, 1, 5), params=sb), event(4, datetime(2021, 1, 3), params=sb), event(5, datetime(2021, 1, 4), params=sb),
              event(6, datetime(2021, 1, 1)), event(7, datetime(2021, 1, 2), params={}), event(8, datetime(2021, 1, 2), "x", sb), event(9, datetime(2021, 1, 4), "x", sb)]
    got = alerts.repeated_alerts(spark.createDataFrame(events, "event_id long, raised_at timestamp, code string, params map<string,string>"))
    assert rows_of(got, "code", "stage", "first_day", "last_day", "days", "events") == sorted([
        ("2", "sb", date(2020, 12, 31), date(2021, 1, 1), 2, 3), ("2", "sb", date(2021, 1, 3), date(2021, 1, 4), 2, 2),
        ("2", None, date(2021, 1, 1), date(2021, 1, 2), 2, 2)], key=repr)
