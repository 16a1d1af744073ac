"""Notices to enrolled people whose wage payment the bank sent back, written as fetched pages stream in.

Each person hears of a payment once. A micro-batch parses the status pages that
arrived in it and adds the notices not written yet, in its own ``batch_id``
partition. Written notices are never changed: a later page that shows the payment as
processed takes nothing back, and a replayed batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.text import upper_strip
from payledger.operators.pages import is_status
from payledger.plans import enrolment, wage
from payledger.sinks import store

NOTICE_SCHEMA = ("person_id long, transact_ref_no string, name string, jcn string, credit_amt_due decimal(18,2), "
                 "rejection_reason string, page_id long, seen_at timestamp")


def rejection_notices(pages: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per person and reference of a rejected payment on their job card.

    The payment's values come from the first page, by page_id, that shows it
    rejected, and there from its first row. Payments without job card or reference
    concern nobody.
    """
    fetches = pages.where(is_status(F.col("url"))).dropDuplicates(["page_id"])
    payments = wage.wage_payments(wage.parsed_status(fetches)).rows
    rejected = payments.where((F.lower("status") == "rejected") & (F.col("transact_ref_no") != "")).select(
        upper_strip("jcn").alias("jcn"), "transact_ref_no", "credit_amt_due", "rejection_reason", "page_id", "row_idx",
        F.col("fetched_at").alias("seen_at"))
    first = F.min_by(F.struct("name", "jcn", "credit_amt_due", "rejection_reason", "page_id", "seen_at"), F.struct("page_id", "row_idx"))
    return (rejected.join(persons.select("person_id", "name", "jcn"), "jcn").groupBy("person_id", "transact_ref_no")
            .agg(first.alias("n")).select("person_id", "transact_ref_no", "n.*"))


def notice_stream(spark: SparkSession, pages_path: str, enrolments: DataFrame, target: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Write the notices of all page files available now; return every notice written so far."""
    persons = store.checkpoint(enrolment.people(enrolments))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store.append_new(store.checkpoint(rejection_notices(batch, persons)), target, ["transact_ref_no", "person_id"], f"stream-{batch_id}")

    reader = spark.readStream.schema(spark.read.parquet(pages_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(pages_path).writeStream.foreachBatch(process_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    notices = spark.createDataFrame([], NOTICE_SCHEMA)
    return store.read_batches(spark, target, notices.schema).select(*notices.columns)


def stream_rejection_notices(spark: SparkSession, root: str) -> DataFrame:
    from payledger.plans.ledger_load import store_root
    from payledger.sources.tables import read_table, stream_path

    target = f"{store_root(spark, root)}/rejection_notices"
    return notice_stream(spark, stream_path(root, "fto_pages"), read_table(spark, root, "enrolments"), f"{target}/written", f"{target}/_checkpoint")
