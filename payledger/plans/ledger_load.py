"""Loading the main ledger: the wage load with all its writes, and the daily run.

Order of writes, so that a failure at any point leaves a consistent state:

1. the cleaned wage rows are written once (a staged version); every later
   table is a projection of that written copy, so pages are parsed once;
2. the rejects table (missing pages, rejected pages, rejected rows);
3. ``transactions``: the rows not stored yet, as a new batch;
4. ``banks``, ``wage_lists``, ``accounts``: the first row of each key not stored
   yet, as a new batch too, so that no load writes old rows again;
5. last, the queue: a new version with types from the overviews and done
   advanced, so an interrupted run is simply run again.
"""

from __future__ import annotations

import re
import traceback
import zlib
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.operators import ledger, queue as queue_ops
from payledger.plans import tracking, wage
from payledger.session import work_dir
from payledger.sinks import csv as csv_sink, publish, store
from payledger.sources.objects import is_run_log
from payledger.sources.tables import pages as read_pages, queue as read_queue, read_table

EXPORT_END = date(2021, 3, 31)
EXPORT_DAYS = 30
# Alert codes of the message catalogue used by the daily run.
RUN_FAILED_CODE = "1"


def store_root(spark: SparkSession, root: str) -> str:
    """Folder of the ledger built from the input tables under ``root``."""
    name = re.sub(r"[^A-Za-z0-9]+", "_", root.strip("/")).strip("_") or "default"
    # Different roots may look alike once their special characters are gone.
    return f"{work_dir(spark)}/payledger/{name}-{zlib.crc32(root.rstrip('/').encode()):08x}"


@dataclass
class LoadResult:
    rows: DataFrame
    rejects: DataFrame
    queue: DataFrame
    paths: dict


def write_wage_load(spark: SparkSession, load: wage.WageLoad, target: str) -> tuple[DataFrame, dict]:
    """Steps 1 to 4: staged rows, then rejects, new transactions and the dimensions.

    Once the rows are written, the other tables are independent of each
    other, so their jobs are submitted together and run concurrently; any
    failure is raised after all of them have finished.
    """
    paths = {"wage_load": store.write_version(load.rows, f"{target}/wage_load")}
    rows = spark.read.parquet(paths["wage_load"])

    def rejects():
        return "rejects", store.write_version(load.rejects.select(*wage.REJECT_COLUMNS), f"{target}/rejects")

    paths.update(store.run_together([rejects] + table_steps(rows, target)))
    return rows, paths


def table_steps(rows: DataFrame, target: str, batch_id: str | None = None) -> list:
    """One step for each table of the main ledger, which adds what ``rows`` have that it lacks.

    Batch loads and streams share these tables. ``transactions`` holds every loaded
    row once, by its page and place; the others the first row of each key.
    """
    def add(spec):
        if spec.unique:
            fresh, keys = ledger.first_per_key(rows, spec.keys, spec.values, drop_null_keys=True), spec.keys
        else:
            fresh, keys = rows.select(*spec.keys, *spec.values), ("page_id", "row_idx")
        store.append_new(fresh, f"{target}/{spec.name}", keys, batch_id)
        return spec.name, f"{target}/{spec.name}"

    return [lambda s=s: add(s) for s in ledger.MAIN_TABLES]


def read_dimension(spark: SparkSession, rows: DataFrame, target: str, name: str) -> DataFrame:
    """One of the ledger's tables of keys; ``rows`` are ledger rows, whose types it has."""
    spec = next(s for s in ledger.MAIN_TABLES if s.name == name)
    return store.read_batches(spark, f"{target}/{name}", ledger.first_per_key(rows, spec.keys, spec.values).schema)


def load_main_ledger(spark: SparkSession, queue: DataFrame, pages: DataFrame, target: str) -> LoadResult:
    load = wage.load_pending_wages(queue, pages, materialize=store.checkpoint)
    rows, paths = write_wage_load(spark, load, target)
    typed = queue_ops.update_fto_type(queue, load.overview)
    advanced = queue_ops.mark_done(typed, rows)
    paths["queue"] = store.write_version(advanced, f"{target}/queue")
    return LoadResult(rows, spark.read.parquet(paths["rejects"]),
                      spark.read.parquet(paths["queue"]), paths)


def wage_ledger_load(spark: SparkSession, root: str) -> DataFrame:
    """Load wage payments of pending orders into the main ledger; return the loaded rows."""
    result = load_main_ledger(spark, read_queue(spark, root), read_pages(spark, root),
                              store_root(spark, root))
    return wage.ledger_columns(result.rows)


# ---------------------------------------------------------------------------
# Ledger tables from the loaded rows
# ---------------------------------------------------------------------------

def _pending_rows(spark, root) -> DataFrame:
    """Rows of the wage load, checkpointed: several tables are made from one parse."""
    return store.checkpoint(wage.load_pending_wages(read_queue(spark, root), read_pages(spark, root)).rows)


def split_ledger_job(spark, root) -> DataFrame:
    """Every ledger table's rows as (table, key, value) text."""
    return ledger.split_ledger(_pending_rows(spark, root))


INSERT_CUTOFF = "2021-03-01 00:00:00"


def insert_if_absent_job(spark, root, cutoff: str = INSERT_CUTOFF) -> DataFrame:
    """Banks built from rows fetched before ``cutoff``, then the later rows inserted."""
    rows = _pending_rows(spark, root)
    before = F.col("fetched_at") < F.to_timestamp(F.lit(cutoff))
    spec = ledger.MAIN_TABLES[0]
    target = ledger.first_per_key(rows.where(before), spec.keys, spec.values, drop_null_keys=True)
    return ledger.insert_if_absent(target, rows.where(~before), spec.keys, spec.values)


def append_transactions(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Append rows batch by batch (one batch per fetch month); a recorded batch never changes.

    The ids of appended batches are recorded in a log next to the table,
    after the rows. A batch that failed before that is written anew.
    """
    batched = (rows.withColumn("batch_id", F.date_format(F.col("fetched_at"), "yyyy-MM"))
               .select("transact_ref_no", "page_id", "row_idx", "batch_id"))
    recorded = store.read_current(spark, f"{table}_batches", T.StructType([T.StructField("batch_id", T.StringType())]))
    fresh = store.checkpoint(batched.join(recorded, "batch_id", "left_anti").select(*batched.columns))
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(table))
    store.write_version(recorded.unionByName(fresh.select("batch_id").distinct()), f"{table}_batches")
    return spark.read.schema(batched.schema).parquet(table)


def append_transactions_job(spark, root) -> DataFrame:
    out = append_transactions(spark, _pending_rows(spark, root), f"{store_root(spark, root)}/transactions_by_month")
    return out.select("transact_ref_no", "page_id", F.col("row_idx").cast("int"), "batch_id")


def export_transactions(rows: DataFrame, banks: DataFrame, accounts: DataFrame,
                        end: date = EXPORT_END, days: int = EXPORT_DAYS) -> DataFrame:
    """Transactions dated from ``end - days`` to ``end`` with bank and account details.

    Left joins keep every transaction; AQE broadcasts a dimension only when
    its measured size is below the broadcast threshold.
    """
    start = end - timedelta(days=days)
    recent = rows.where(F.col("transact_date").between(F.lit(start), F.lit(end)))
    out = (recent.join(banks.select("ifsc_code", "bank_code").withColumnRenamed("bank_code", "_bank"),
                       "ifsc_code", "left")
           .join(accounts.select("jcn", "acc_no", "ifsc_code", F.col("prmry_acc_holder_name").alias("_holder")),
                 ["jcn", "acc_no", "ifsc_code"], "left"))
    return out.select("page_id", F.col("row_idx").cast("int").alias("row_idx"), "transact_ref_no",
                      "transact_date", "ifsc_code", F.col("_bank").alias("bank_code"), "jcn",
                      F.col("_holder").alias("prmry_acc_holder_name"), "credit_amt_due")


def export_transactions_job(spark, root, end: date = EXPORT_END, days: int = EXPORT_DAYS) -> DataFrame:
    """Recent transactions with bank and account details, written as CSV and read back."""
    rows = _pending_rows(spark, root)
    banks = ledger.first_per_key(rows, ("ifsc_code",), ("bank_code",))
    accounts = ledger.first_per_key(rows, ("jcn", "acc_no", "ifsc_code"), ("prmry_acc_holder_name",))
    out = export_transactions(rows, banks, accounts, end, days)
    base = store_root(spark, root)
    path = store.write_version(out, f"{base}/export_transactions")
    store.write_version(spark.read.parquet(path), f"{base}/export_transactions_csv", fmt="csv",
                        **csv_sink.WRITE_OPTIONS)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# The daily run
# ---------------------------------------------------------------------------

def run_time(pages: DataFrame) -> datetime:
    """Run time taken from the data (latest fetch), so reruns name things alike."""
    return pages.agg(F.max("fetched_at")).first()[0]


ALERT_SCHEMA = T.StructType([
    T.StructField("raised_at", T.TimestampType()),
    T.StructField("code", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
])


def raise_alert(spark: SparkSession, target: str, code: str, params: dict, at: datetime) -> None:
    """Append one alert event to the run's alert table."""
    spark.createDataFrame([(at, code, params)], ALERT_SCHEMA).write.mode("append").parquet(f"{target}/alerts")


def queue_to_run(spark: SparkSession, queue: DataFrame, target: str) -> DataFrame:
    """The queue that the last run left, with the orders queued since."""
    last = store.read_current(spark, f"{target}/queue", queue.select(*queue_ops.QUEUE_COLUMNS).schema)
    added = queue.join(last.select("fto_no"), "fto_no", "left_anti")
    return last.unionByName(added.select(*last.columns))


def daily_run(spark: SparkSession, queue: DataFrame, pages: DataFrame, objects: DataFrame,
              target: str, run_ts: datetime | None = None, export_days: int = EXPORT_DAYS) -> DataFrame:
    """Load pending wage pages, archive the run log, export recent rows, advance the queue.

    The ledger is written first and the queue last, as a new version, so a
    failed run leaves the previous queue in force and is simply rerun. On
    failure an alert (run failed, with the traceback) is recorded and the
    error re-raised; a run log that can't be archived raises an alert too.
    """
    run_ts = run_ts or run_time(pages)
    stamp = run_ts.strftime("%Y%m%d_%H%M%S")
    try:
        queue = queue_to_run(spark, queue, target)
        load = wage.load_pending_wages(queue, pages, materialize=store.checkpoint)
        rows, _ = write_wage_load(spark, load, target)
        copies = publish.publish(objects.where(is_run_log()).select("object_key", "content"), [f"{target}/archive"], publish.snapshot_name(run_ts))
        for copy in copies.where(~F.col("ok")).collect():  # one row per target
            raise_alert(spark, target, RUN_FAILED_CODE, {"traceback": f"run log not archived: {copy['target']}/{copy['name']}"}, run_ts)
        banks, accounts = (read_dimension(spark, rows, target, name) for name in ("banks", "accounts"))
        export = export_transactions(rows, banks, accounts, run_ts.date(), export_days)
        csv_sink.write_csv(export, f"{target}/exports/transactions_{stamp}")
        advanced = tracking.queue_after_run(queue, rows, tracking.recorded_overviews(pages, f"{target}/overviews"))
        return spark.read.parquet(store.write_version(advanced, f"{target}/queue"))
    except Exception:
        raise_alert(spark, target, RUN_FAILED_CODE, {"traceback": traceback.format_exc()}, run_ts)
        raise


def etl_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily run over the stored tables; returns the queue after the run."""
    return daily_run(spark, read_queue(spark, root), read_pages(spark, root),
                     read_table(spark, root, "stored_objects"), store_root(spark, root))
