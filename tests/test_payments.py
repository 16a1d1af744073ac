"""Payments across layouts, months and workers. All pages, people and payments are made up."""

import hashlib
import hmac
from datetime import date, datetime
from decimal import Decimal

from pages import DETAIL_URL, STATUS_URL, detail_page, overview_values, status_page, wage_row

from payledger.plans import enrolment, payments, tracking, wage

PAGES = "page_id long, url string, html string, fetched_at timestamp, server string"
ORDER = "CH3316016_010420FTO_{}"


def reference(n):
    return f"{n:010d}NRG{n:017d}"


def branch_row(ref, status="PROCESSED", amount="100.00", when="05/04/2020"):
    return [1, "UMO", "CH-1", ref, when, "s.k.verma", "WL1", "holder", "B1", "BANK0000001", amount, amount, status, "12/4/2020", "", "U", ""]


def material_row(ref, amount="7,000.00", when="05/04/2020"):
    return [1, "UMO", ref, when, "stone works", "V1", "VO1", "holder", "B1", "BANK0000001", amount, amount, "PROCESSED", "12/4/2020", "", "U", ""]


def status(page_id, n, rows, when, kind="Wage"):
    order = ORDER.format(n)
    return page_id, STATUS_URL.format(fto=order), status_page(overview_values(order, kind), rows), when, "s1"


def detail(page_id, n, flag, rows, when):
    return page_id, DETAIL_URL.format(flg=flag, fto=ORDER.format(n), digest="x"), detail_page(rows), when, "s1"


def test_newest_record_of_each_reference_is_whole(spark):
    a, b, c = reference(1), reference(2), reference(3)
    pages = spark.createDataFrame([
        status(1, 1, [wage_row(f" {a} ", amount="1.00"), wage_row(a, amount="2.00"), wage_row(""), wage_row(b, "30/02/2021")], datetime(2021, 1, 5)),
        detail(2, 1, "W", [branch_row(a, "REJECTED", "3.00"), branch_row(b), branch_row("short")], datetime(2021, 1, 3)),
        detail(3, 2, "M", [material_row(a), material_row(c, when="31/02/2021")], datetime(2021, 1, 5)),
        status(4, 3, [wage_row(c)], datetime(2021, 1, 1), "Material"),
    ], PAGES)
    got = payments.newest_per_reference(payments.payments_of_all_layouts(pages)).collect()
    assert sorted((r.transact_ref_no, r.layout, r.page_id, r.payee, r.credit_amt_due, r.status, r.copies, r.layouts) for r in got) == [
        (a, "material", 3, "stone works", Decimal("7000.00"), "Processed", 4, ["branch", "material", "wage"]),
        (b, "branch", 2, "S.K.Verma", Decimal("100.00"), "Processed", 1, ["branch"]),
        (c, "material", 3, "stone works", Decimal("7000.00"), "Processed", 1, ["material"])]
    assert {r.transact_ref_no: r.transact_date for r in got} == {a: date(2020, 4, 5), b: date(2020, 4, 5), c: None}
    assert {r.fto_no for r in got} == {ORDER.format(1), ORDER.format(2)}
    first = payments.newest_per_reference(payments.payments_of_all_layouts(pages.where("page_id = 1"))).collect()
    assert [(r.transact_ref_no, r.credit_amt_due, r.copies) for r in first] == [(a, Decimal("1.00"), 2)]  # the first of equal rows


def test_monthly_totals_stay_as_they_were_known(spark):
    paid = [wage_row("a", "05/04/2020", amount="10.00"), wage_row("b", "", amount="")]
    pages = spark.createDataFrame([
        status(1, 1, [wage_row("a", "05/04/2020", status="Rejected", amount="10.00")], datetime(2021, 1, 5)),
        status(2, 1, paid, datetime(2021, 3, 5)),
        status(3, 2, [wage_row("c", "06/04/2020", amount="5.00")], datetime(2021, 2, 1)),
        (4, STATUS_URL.format(fto=ORDER.format(2)), "<p>", datetime(2021, 4, 1), "s1"),  # can't be read, but is the latest
    ], PAGES)
    april = date(2020, 4, 1)
    assert sorted(map(tuple, payments.restated_totals(pages).collect()), key=repr) == sorted([
        (date(2021, 1, 1), april, 1, 0, 1, Decimal("10.00")), (date(2021, 2, 1), april, 2, 1, 1, Decimal("15.00")),
        (date(2021, 3, 1), april, 2, 2, 0, Decimal("15.00")), (date(2021, 3, 1), None, 1, 1, 0, None),
        (date(2021, 4, 1), april, 1, 1, 0, Decimal("10.00")), (date(2021, 4, 1), None, 1, 1, 0, None)], key=repr)


LEDGER = ("transact_ref_no string, jcn string, fto_no string, transact_date date, processed_date date, credit_amt_due decimal(18,2), "
          "credit_amt_actual decimal(18,2), status string, rejection_reason string, fetched_at timestamp, page_id long, row_idx int")


def ledger_row(ref, jcn, sent=date(2021, 1, 1), done=date(2021, 1, 3), status="Processed", reason="", order="CH3316016_1", page_id=1, row=1, amount="5.00"):
    return ref, jcn, order, sent, done, Decimal(amount), Decimal(amount), status, reason, datetime(2021, 2, page_id), page_id, row


def test_release_hides_workers_and_small_groups(spark):
    rows = [ledger_row(f"r{i}", f" ch-{i % 5} ") for i in range(7)] + [ledger_row("x", None), ledger_row("y", "CH-1", done=None)]
    rows += [ledger_row(f"s{i}", f"CH-{i}", order="odd") for i in range(4)]  # a group of four
    frame = spark.createDataFrame(rows, LEDGER)
    got = payments.research_release(frame, "made-up secret").collect()
    digest = lambda card: hmac.new(b"made-up secret", card.encode(), hashlib.sha256).hexdigest()
    assert sorted(str(r.worker) for r in got) == sorted([digest(f"CH-{i % 5}") for i in range(7)] + ["None", digest("CH-1")])
    assert {(r.block_code, r.month) for r in got} == {("3316016", date(2021, 1, 1))} and {r.days for r in got} == {2, None}
    other = payments.research_release(frame, "x" * 90, min_workers=4).collect()
    assert len(other) == 13 and not {r.worker for r in other if r.worker} & {r.worker for r in got}


def test_open_rejections_of_each_card(spark):
    day = lambda n: date(2021, 1, n)
    sent_back = dict(status="REJECTED", reason="No Account")
    rows = [
        ledger_row("a", "CH-1", done=day(5)), ledger_row("b", "ch-1 ", done=day(5), **sent_back), ledger_row("c", "CH-1", done=day(6), **sent_back),
        ledger_row("c", "CH-1", done=day(7), page_id=2, status="rejected", reason="Name Differs"),  # the newer record of c
        ledger_row("d", "CH-2", done=day(1), **sent_back), ledger_row("d", "CH-2", done=day(2), page_id=2),
        ledger_row("", "CH-3", **sent_back), ledger_row(None, "CH-3", row=2, **sent_back), ledger_row("e", "CH-3", done=None, **sent_back)]
    persons = spark.createDataFrame([(2, "CH-3"), (1, "CH-3"), (3, None)], "person_id long, jcn string")
    got = enrolment.unresolved_rejections(spark.createDataFrame(rows, LEDGER), persons).collect()
    assert sorted(map(tuple, got)) == [
        ("CH-1", 1, Decimal("5.00"), day(7), day(7), ["Name Differs"], day(5), []),
        ("CH-3", 2, Decimal("10.00"), day(3), day(3), ["No Account"], None, [1, 2])]


def test_cards_are_proposed_only_if_unique(spark):
    cards = enrolment.known_cards(spark.createDataFrame([("ch-01/1",), ("CH-01/1 ",), ("CH-02/1",), ("CH-0/21",), ("",), (None,)], "jcn string"))
    persons = spark.createDataFrame([(1, "CH-01/1"), (2, "CH011"), (3, "CH.021"), (4, "--"), (5, "CH-99"), (6, None)], "person_id long, jcn string")
    assert sorted(map(tuple, enrolment.repaired_cards(persons, cards).collect())) == [
        (2, "CH011", 1, "CH-01/1"), (3, "CH.021", 2, None), (4, "--", 0, None), (5, "CH-99", 0, None)]


def test_waiting_times_of_each_block(spark):
    def order(n, first, second, credited, number="CH3316016_010420FTO_{}"):
        number = number.format(n)
        values = overview_values(number)
        values[6], values[7], values[10] = first, second, credited
        return n, STATUS_URL.format(fto=number), status_page(values, []), datetime(2021, 1, 1), "s1"

    pages = spark.createDataFrame([order(1, "1/4/2020", "03/04/2020", "10/04/2020"), order(2, "05/04/2020", "04/04/2020", "--"),
                                   order(3, "07/04/2020", "--", "--"), order(4, "06/04/2020", "31/02/2020", "--"), order(5, "--", "--", "--"),
                                   order(6, "--", "--", "--", "CH9999999_010420FTO_{}"), order(7, "--", "--", "--", "AB_FTO_{}")], PAGES)
    blocks = spark.createDataFrame([("3316016", "UMO")], "block_code string, block_name string")
    got = tracking.signing_delays(wage.parsed_status(wage.current_status_pages(pages)), blocks).collect()
    assert sorted(map(tuple, got)) == [("3316016", "UMO", 5, 2, 0.5, 1, 7.0, 2, date(2020, 4, 6)), ("9999999", None, 1, 0, None, 0, None, 0, None)]


def test_unreadable_overviews_are_listed_with_what_was_found(spark):
    whole = status(1, 1, [], datetime(2021, 1, 1))
    cut = whole[2].split(" e-FMS")[0]
    pages = spark.createDataFrame([whole, (2, STATUS_URL.format(fto="AB"), cut + " e-FMS </td><td", whole[3], "s1"), (3, "fto_status_dtl.aspx?x", "<table>", whole[3], "s1")], PAGES)
    got = wage.overview_rejects(wage.parsed_status(wage.current_status_pages(pages))).collect()
    assert sorted((r.page_id, r.fto_no, r.reason, r.found) for r in got) == [(2, None, "short_overview", 6), (3, None, "no_table", 0)]
