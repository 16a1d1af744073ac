"""Enrolled people with their payments, and checks over branch and material pages. All people, vendors and payments are made up."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pages import DETAIL_URL, detail_page

from payledger.plans import enrolment, material, reports

PAGES = "page_id long, url string, html string, fetched_at timestamp, server string"
PAYMENTS = ("transact_ref_no string, jcn string, transact_date date, credit_amt_due decimal(18,2), status string, "
            "page_id long, row_idx int")


@pytest.fixture(scope="module")
def people(spark):
    return enrolment.people(spark.createDataFrame([
        (1, " Asha ", " ch-1 ", "V", date(2021, 1, 2), 7),
        (1, "Later", "CH-9", "V", date(2021, 1, 3), 1),
        (2, "Binu", "  ", "W", date(2021, 1, 1), 1),
    ], "person_id long, name string, jcn string, village string, enrolled_on date, camp_id long"))


@pytest.fixture(scope="module")
def payments(spark):
    main = spark.createDataFrame([
        ("R1", "ch-1", date(2021, 3, 30), Decimal("100.00"), "Processed", 5, 1),
        ("R1", "CH-1", date(2021, 3, 30), Decimal("999.00"), "Rejected", 5, 2),
        ("R2", "CH-1", date(2021, 3, 23), Decimal("1.00"), "Processed", 5, 3),
        ("R3", "CH-1", date(2021, 3, 24), Decimal("50.00"), "Rejected", 9, 1)], PAYMENTS)
    alternate = spark.createDataFrame([
        ("R1", "CH-1", date(2021, 3, 30), Decimal("7.00"), "Rejected", 1, 1),
        ("R4", "CH-5", date(2021, 3, 31), Decimal("7.00"), "Processed", 1, 2)], PAYMENTS)
    return enrolment.recent_payments(main, alternate)


def test_first_enrolment_counts(people):
    assert sorted(map(tuple, people.collect())) == [
        (1, "Asha", "CH-1", "V", date(2021, 1, 2)), (2, "Binu", None, "W", date(2021, 1, 1))]


def test_recent_payments_prefer_the_main_ledger(payments):
    assert sorted((r.transact_ref_no, r.credit_amt_due, r.source) for r in payments.collect()) == [
        ("R1", Decimal("100.00"), "main"), ("R3", Decimal("50.00"), "main"), ("R4", Decimal("7.00"), "alt")]


def test_every_person_stays_with_or_without_payments(people, payments):
    joined = enrolment.people_with_payments(people, payments).collect()
    assert sorted((r.person_id, r.transact_ref_no) for r in joined) == [(1, "R1"), (1, "R3"), (2, None)]


def test_call_scripts_sum_up_the_window(people, payments):
    wording = people.sparkSession.createDataFrame([
        ("welcome", "Hello {name}."), ("processed", "{count} paid, {amount} in total."), ("rejected", "{name}: {count} sent back, {amount}."),
        ("none", "Nothing for {name}.")], "situation string, wording string")
    scripts = enrolment.call_scripts(enrolment.people_with_payments(people, payments), people, wording).collect()
    assert sorted((r.person_id, r.script_type, r.script) for r in scripts) == [
        (1, "dynamic", "1 paid, 100.00 in total."), (1, "dynamic", "Asha: 1 sent back, 50.00."), (1, "static", "Hello Asha."),
        (2, "dynamic", "Nothing for Binu."), (2, "static", "Hello Binu.")]


def reference(n):
    return f"{n:010d}NRG{n:017d}"


def branch_row(n, amount, ifsc="BANK0000001"):
    return [n, "UMO", "CH-1", reference(n), "05/04/2020", "s.k.verma", "WL1", "holder", "B1", ifsc,
            amount, amount, "PROCESSED", "12/4/2020", "", "UTR1", ""]


def material_row(n, amount, ifsc="BANK0000001"):
    return [n, "UMO", f"M{n}", "05/04/2020", "Stone Works", "V1", "VO1", "holder", "B1", ifsc,
            amount, amount, "PROCESSED", "12/4/2020", "", "UTR1", ""]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("details"))
    pages = [("W", "X1FTO_1", [branch_row(1, "100.00"), branch_row(2, "50"), branch_row(9, "150.00", "Total")]),
             ("W", "X2FTO_1", [branch_row(1, "100.00")]),
             ("M", "M1FTO_1", [material_row(1, "1,000.50"), material_row(2, "2"), material_row(9, "1,000.00", "Total")]),
             ("M", "M2FTO_1", [material_row(3, "5")])]
    spark.createDataFrame([(i, DETAIL_URL.format(flg=flg, fto=order, digest="stored"), detail_page(rows), datetime(2021, 1, 1), "s1")
                           for i, (flg, order, rows) in enumerate(pages)], PAGES).write.parquet(f"{folder}/fto_pages.parquet")
    named = "\n".join(["no,url", *(f"{i},{DETAIL_URL.format(flg='M', fto=order, digest='seed')}" for i, order in enumerate(("M1FTO_1", "M7FTO_1")))])
    spark.createDataFrame([(1, "m.csv", "csv", named)], "file_id long, file_name string, format string, content string"
                          ).write.parquet(f"{folder}/seed_files.parquet")
    return folder


def test_stated_totals_are_compared_with_the_rows(spark, root):
    found = material.amount_reconciliation_job(spark, root).collect()
    assert sorted((r.fto_no, r.rows_sum, r.stated, r["diff"], r.matches) for r in found) == [
        ("M1FTO_1", Decimal("1002.50"), Decimal("1000.00"), Decimal("-2.50"), False),
        ("X1FTO_1", Decimal("150.00"), Decimal("150.00"), Decimal("0.00"), True)]


def test_a_reference_paid_in_two_orders_is_reported(spark, root):
    found = reports.duplicate_payment_refs_job(spark, root).collect()
    assert [tuple(r) for r in found] == [("branch", reference(1), 2, 2)]


def test_material_load_reads_the_pages_its_seeds_name(spark, root):
    loaded = material.material_payments_load(spark, root).collect()
    assert sorted((r.fto_no, r.transact_ref_no, r.credit_amt_due) for r in loaded) == [
        ("M1FTO_1", "M1", "1,000.50"), ("M1FTO_1", "M2", "2")]
    rejects = material.material_load(spark.read.parquet(f"{root}/fto_pages.parquet"), spark.read.parquet(f"{root}/seed_files.parquet"))[1]
    # The two heading rows above the payments fall within the rows read, and are told apart by their missing cells.
    assert sorted((r.step, r.reason) for r in rejects.collect()) == [
        ("fetch", "missing_page"), ("validate", "no_block_name"), ("validate", "null_ifsc"), ("validate", "total_row")]
