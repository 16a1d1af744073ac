"""Enrolled workers: the person table, their recent payments and call scripts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions.text import strip, upper_strip
from payledger.plans import alerts, branch, wage
from payledger.sinks import store
from payledger.sources.tables import pages as read_pages, queue as read_queue, read_table

WINDOW_END = date(2021, 3, 31)
WINDOW_DAYS = 7


def people(enrolments: DataFrame) -> DataFrame:
    """One row per person_id: the first enrolment by (enrolled_on, camp_id, name).

    The job card number is stripped and upper-cased (blank becomes NULL);
    the name is stripped only.
    """
    first = F.min_by(F.struct("name", "jcn", "village", "enrolled_on"),
                     F.struct("enrolled_on", "camp_id", "name"))
    out = enrolments.groupBy("person_id").agg(first.alias("p")).select("person_id", "p.*")
    return out.select("person_id", strip("name").alias("name"), upper_strip("jcn").alias("jcn"),
                      "village", "enrolled_on")


def recent_payments(main: DataFrame, alt: DataFrame, end: date = WINDOW_END,
                    days: int = WINDOW_DAYS) -> DataFrame:
    """Main and alternate payments dated within the window, one per reference.

    A reference on both sides keeps its main row; within a side the row with
    the smallest (page_id, row_idx) wins.
    """
    cols = ("transact_ref_no", "jcn", "transact_date", "credit_amt_due", "status", "page_id", "row_idx")
    both = (main.select(*cols, F.lit(0).alias("_side"), F.lit("main").alias("source"))
            .unionByName(alt.select(*cols, F.lit(1).alias("_side"), F.lit("alt").alias("source"))))
    start = end - timedelta(days=days)
    recent = both.where(F.col("transact_date").between(F.lit(start), F.lit(end)))
    first = F.min_by(F.struct("jcn", "transact_date", "credit_amt_due", "status", "source"),
                     F.struct("_side", "page_id", "row_idx"))
    return recent.groupBy("transact_ref_no").agg(first.alias("p")).select("transact_ref_no", "p.*")


def people_with_payments(persons: DataFrame, payments: DataFrame) -> DataFrame:
    """Each person with each of their payments (matched on the formatted job card)."""
    pay = payments.withColumn("_jcn", upper_strip("jcn")).drop("jcn")
    out = persons.join(pay, persons["jcn"] == pay["_jcn"], "left")
    return out.select("person_id", "jcn", "transact_ref_no", "transact_date", "credit_amt_due",
                      "status", "source")


def known_cards(payments: DataFrame) -> DataFrame:
    """The distinct job card numbers on payments, stripped and upper-cased."""
    return payments.select(upper_strip("jcn").alias("jcn")).where(F.col("jcn").isNotNull()).distinct()


def repaired_cards(persons: DataFrame, cards: DataFrame) -> DataFrame:
    """People whose job card number is on no payment, with the card it was probably meant to be.

    A card is a candidate if it equals the number once everything but letters and
    digits is dropped from both; it is proposed only if it is the only one.
    """
    plain = lambda c: F.nullif(F.regexp_replace(c, r"[^\p{L}\p{Nd}]", ""), F.lit(""))
    lost = persons.where(F.col("jcn").isNotNull()).select("person_id", "jcn").join(cards, "jcn", "left_anti")
    alike = cards.groupBy(plain("jcn").alias("plain")).agg(F.count(F.lit(1)).alias("n"), F.min("jcn").alias("card"))
    found = lost.withColumn("plain", plain("jcn")).join(alike, "plain", "left")
    return found.select("person_id", "jcn", F.coalesce("n", F.lit(0)).alias("candidates"),
                        F.when(F.col("n") == 1, F.col("card")).alias("proposed_jcn"))


def unresolved_rejections(payments: DataFrame, persons: DataFrame) -> DataFrame:
    """Job cards whose wages the bank sent back, without a payment that went through since.

    A reference counts once, with its newest record; payments without a reference
    each count. ``people`` lists who is enrolled with the card.
    """
    # Rows without a reference are told apart by their place.
    place = F.when(F.coalesce(F.col("transact_ref_no"), F.lit("")) == "", F.struct("page_id", "row_idx"))
    values = F.struct("jcn", "processed_date", "status", "credit_amt_due", "rejection_reason")
    newest = (payments.groupBy(F.nullif("transact_ref_no", F.lit("")).alias("ref"), place.alias("place"))
              .agg(F.max_by(values, F.struct("fetched_at", "page_id", -F.col("row_idx"))).alias("p")).select("p.*"))
    rows = newest.withColumn("jcn", upper_strip("jcn")).where("jcn is not null and processed_date is not null")
    sent_back = F.lower("status") == "rejected"
    # At most one row a day for each card, however many payments it has.
    days = store.checkpoint(rows.groupBy("jcn", "processed_date").agg(
        F.count_if(F.lower("status") == "processed").alias("paid"), F.count_if(sent_back).alias("rejections"),
        F.sum(F.when(sent_back, F.col("credit_amt_due"))).alias("amount"),
        F.collect_set(F.when(sent_back, F.nullif("rejection_reason", F.lit("")))).alias("reasons")))
    last_paid = days.where("paid > 0").groupBy("jcn").agg(F.max("processed_date").alias("last_paid"))
    still_open = days.where("rejections > 0").join(last_paid, "jcn", "left").where("last_paid is null or processed_date > last_paid")
    cards = still_open.groupBy("jcn").agg(
        F.sum("rejections").alias("rejections"), F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.min("processed_date").alias("first_rejected"), F.max("processed_date").alias("last_rejected"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"), F.max("last_paid").alias("last_paid"))
    enrolled = persons.where("jcn is not null").groupBy("jcn").agg(F.array_sort(F.collect_set("person_id")).alias("people"))
    return cards.join(enrolled, "jcn", "left").withColumn("people", F.coalesce("people", F.array().cast("array<bigint>")))


def _inputs(spark, root):
    pages, queue = read_pages(spark, root), read_queue(spark, root)
    main = wage.load_pending_wages(queue, pages).rows
    alt = branch.branch_ledger_rows(spark, root)
    return read_table(spark, root, "enrolments"), main, alt


def repair_job_cards_job(spark, root) -> DataFrame:
    """Enrolled job card numbers that no current wage payment has, with the card proposed instead."""
    payments = wage.current_wage_payments(read_pages(spark, root))
    return repaired_cards(people(read_table(spark, root, "enrolments")), store.checkpoint(known_cards(payments)))


def unresolved_rejections_job(spark, root) -> DataFrame:
    return unresolved_rejections(wage.current_wage_payments(read_pages(spark, root)), people(read_table(spark, root, "enrolments")))


def load_enrolment_job(spark, root) -> DataFrame:
    return people(read_table(spark, root, "enrolments"))


def join_enrolment_transactions_job(spark, root, end: date = WINDOW_END) -> DataFrame:
    enrolments, main, alt = _inputs(spark, root)
    return people_with_payments(people(enrolments), recent_payments(main, alt, end))


def call_scripts(joined: DataFrame, persons: DataFrame, scripts: DataFrame) -> DataFrame:
    """What a caller reads to each enrolled person: the greeting, then one text for each state their payments are in.

    ``scripts`` gives the wording of each ``situation``: ``welcome`` for the static
    script everyone hears; ``processed``, ``pending`` and ``rejected`` with the number
    and sum of such payments in the window; ``none`` without payments. A sum that no
    payment states is 0. Situations without wording give no text.
    """
    status = F.lower("status")
    state = F.when(F.col("transact_ref_no").isNull(), "none").when(status.isin("processed", "rejected"), status).otherwise("pending")
    told = joined.groupBy("person_id", state.alias("situation")).agg(
        F.count("transact_ref_no").alias("count"), F.coalesce(F.sum("credit_amt_due"), F.lit(0)).cast("decimal(28,2)").alias("amount"))
    welcome = persons.select("person_id", F.lit("welcome").alias("situation"), F.lit(0).cast("bigint").alias("count"), F.lit(0).cast("decimal(28,2)").alias("amount"))
    lines = told.unionByName(welcome).join(persons, "person_id").join(scripts.select("situation", "wording"), "situation")
    values = F.create_map(F.lit("name"), F.coalesce("name", F.lit("")), F.lit("count"), F.col("count").cast("string"),
                          F.lit("amount"), F.col("amount").cast("string"))
    kind = F.when(F.col("situation") == "welcome", "static").otherwise("dynamic")
    return lines.select("person_id", "jcn", "name", "village", kind.alias("script_type"), "situation",
                        alerts.fill_template(F.col("wording"), values).alias("script"))


def enrolment_call_lists_job(spark, root, end: date = WINDOW_END) -> DataFrame:
    enrolments, main, alt = _inputs(spark, root)
    persons = people(enrolments)
    return call_scripts(people_with_payments(persons, recent_payments(main, alt, end)), persons, read_table(spark, root, "call_scripts"))


def _sql_whitespace() -> str:
    from payledger.functions.text import WHITESPACE
    return WHITESPACE


# Reference SQL (DuckDB) for the person table: first enrolment per person.
LOAD_ENROLMENT_SQL = f"""
WITH firsts AS (
  SELECT person_id,
         arg_min(struct_pack(name := name, jcn := jcn, village := village, enrolled_on := enrolled_on),
                 struct_pack(d := enrolled_on, c := camp_id, n := name)) AS p
  FROM enrolments GROUP BY person_id)
SELECT person_id, trim(p.name, '{_sql_whitespace()}') AS name,
       nullif(upper(trim(p.jcn, '{_sql_whitespace()}')), '') AS jcn, p.village AS village,
       p.enrolled_on AS enrolled_on
FROM firsts
"""
