"""The object store listing and its run-log and export objects.

Stored objects arrive as a table (object_key, last_modified, size_bytes,
content). Listing, bulk reading and log parsing are column expressions over
that table; each object is one row, each log line one exploded row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.functions.text import strip
from payledger.functions.time import utc_date, utc_month, utc_timestamp_from_text

DEFAULT_PREFIXES = ("logs/", "exports/")
DEFAULT_SUFFIX = ".csv"
LOG_PREFIX = "logs/"
# Fields of a run-log line, in order; the third may itself contain the separator.
LOG_FIELDS = ("name", "lineno", "exc_info", "asctime", "filename", "funcname", "levelno", "message")
LOG_SEPARATOR = ", "
# Names the snapshot of a table in which no object has a time.
NO_RUN_TIME = datetime(1970, 1, 1)


def list_objects(objects: DataFrame, prefixes=DEFAULT_PREFIXES, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Objects under any prefix and ending in suffix, each once.

    Empty objects and those whose last path segment starts with ``_``
    (markers such as _SUCCESS) are left out.
    """
    key = F.col("object_key")
    under = F.lit(False)
    for p in prefixes:
        under = under | key.startswith(p)
    last_segment = F.element_at(F.split(key, "/"), -1)
    keep = under & key.endswith(suffix) & (F.col("size_bytes") > 0) & ~last_segment.startswith("_")
    return objects.where(keep).select("object_key", "last_modified", "size_bytes")


def read_objects(objects: DataFrame, keys: DataFrame) -> DataFrame:
    """Content of the objects named in ``keys``; keys not stored give missing = true."""
    stored = objects.select("object_key", "content", F.lit(True).alias("_stored"))
    out = keys.select("object_key").distinct().join(stored, "object_key", "left")
    return out.select("object_key", "content", F.octet_length("content").cast("long").alias("bytes"),
                      F.col("_stored").isNull().alias("missing"))


def parse_run_logs(objects: DataFrame) -> DataFrame:
    """One row per non-empty line of each run-log object, split into its eight fields.

    Fields are joined by ', ' without quoting and exc_info may contain that
    separator, so the first two fields are taken from the left, the last
    five from the right, and exc_info is what lies between. A line with
    fewer than eight fields keeps its first two; the others are NULL.
    """
    logs = objects.where(F.col("object_key").startswith(LOG_PREFIX)
                         & F.col("object_key").endswith(DEFAULT_SUFFIX) & F.col("content").isNotNull())
    lines = logs.select("object_key", F.posexplode(F.split("content", "\n")).alias("i", "line"))
    lines = lines.where(F.col("line") != "").withColumn("f", F.split("line", LOG_SEPARATOR))
    n = F.size("f")

    def right(k):
        return F.when(n >= 8, F.try_element_at(F.col("f"), F.lit(-k)))

    middle = F.array_join(F.slice(F.col("f"), F.lit(3), F.greatest(n - 7, F.lit(0))), LOG_SEPARATOR)
    out = lines.select(
        "object_key", (F.col("i") + 1).cast("int").alias("line_no"),
        F.try_element_at(F.col("f"), F.lit(1)).alias("name"),
        F.try_element_at(F.col("f"), F.lit(2)).try_cast("int").alias("lineno"),
        F.when(n >= 8, middle).alias("exc_info"),
        right(5).alias("asctime"), right(4).alias("filename"), right(3).alias("funcname"),
        right(2).try_cast("int").alias("levelno"), F.ltrim(right(1)).alias("message"))
    return out.withColumn("logged_at", utc_timestamp_from_text(out, "asctime")).select(
        "object_key", "line_no", "name", "lineno", "exc_info", "logged_at", "filename",
        "funcname", "levelno", "message")


def run_log_error_summary(lines: DataFrame) -> DataFrame:
    """Log lines per UTC day, level and kind (message up to ':' or its first word)."""
    msg = F.col("message")
    kind = F.when(msg.contains(":"), strip(F.substring_index(msg, ":", 1))).otherwise(
        strip(F.regexp_extract(msg, r"^\s*(\S*)", 1)))
    return (lines.withColumn("day", utc_date(lines, "logged_at")).withColumn("kind", kind)
            .groupBy("day", "levelno", "kind").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if(F.col("exc_info") != "None").alias("with_exception")))


def object_store_usage(objects: DataFrame) -> DataFrame:
    """Stored objects and bytes per top-level prefix and UTC month of last change."""
    return (objects.withColumn("prefix", F.substring_index("object_key", "/", 1))
            .withColumn("month", utc_month(objects, "last_modified"))
            .groupBy("prefix", "month").agg(
                F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").cast("long").alias("bytes"))
            .withColumn("kb", F.col("bytes") / 1024.0))


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables
# ---------------------------------------------------------------------------

def _objects(spark, root) -> DataFrame:
    from payledger.sources.tables import read_table
    return read_table(spark, root, "stored_objects")


def list_objects_job(spark, root) -> DataFrame:
    return list_objects(_objects(spark, root))


def read_objects_job(spark, root) -> DataFrame:
    objects = _objects(spark, root)
    return read_objects(objects, list_objects(objects))


def parse_run_logs_job(spark, root) -> DataFrame:
    return parse_run_logs(_objects(spark, root))


def run_log_error_summary_job(spark, root) -> DataFrame:
    return run_log_error_summary(parse_run_logs(_objects(spark, root)))


def object_store_usage_job(spark, root) -> DataFrame:
    return object_store_usage(_objects(spark, root))


def publish_snapshot_job(spark, root, targets=None, run_ts=None) -> DataFrame:
    """Publish the run-log objects under ``log_<yyyyMMdd_HHmmss>`` to each target, then take them off the object table.

    Targets default to two folders under the ledger store; the run time
    defaults to the newest object's last_modified, so reruns name alike. The
    input table stays as it is; its next version is written to the store.
    """
    from payledger.plans.ledger_load import store_root
    from payledger.sinks import publish

    objects, base = _objects(spark, root), store_root(spark, root)
    if run_ts is None:
        run_ts = objects.agg(F.max("last_modified")).first()[0] or NO_RUN_TIME
    if targets is None:
        targets = [f"{base}/published/primary", f"{base}/published/secondary"]
    return move_run_logs(objects, targets, publish.snapshot_name(run_ts), f"{base}/stored_objects")


def is_run_log() -> Column:
    """Whether an object is a run log: a .csv with content under logs/."""
    return F.coalesce(F.col("object_key").startswith(LOG_PREFIX) & F.col("object_key").endswith(DEFAULT_SUFFIX)
                      & F.col("content").isNotNull(), F.lit(False))


def move_run_logs(objects: DataFrame, targets, name: str, table: str) -> DataFrame:
    """Copy the run logs to every target, then write the object table's next version; returns one row per copy.

    The new version leaves the run logs out if at least one copy reads back
    equal; if none does, it keeps them, so no log is ever lost.
    """
    from payledger.sinks import publish, store

    copies = publish.publish(objects.where(is_run_log()).select("object_key", "content"), targets, name)
    copied = any(row["ok"] for row in copies.select("ok").collect())  # one row per target
    store.write_version(objects.where(~is_run_log()) if copied else objects, table)
    return copies


# Reference SQL (DuckDB, input tables as views) for the object-store jobs.
LIST_OBJECTS_SQL = """
SELECT object_key, last_modified, size_bytes FROM stored_objects
WHERE (starts_with(object_key, 'logs/') OR starts_with(object_key, 'exports/'))
  AND ends_with(object_key, '.csv') AND size_bytes > 0
  AND NOT starts_with(string_split(object_key, '/')[-1], '_')
"""

READ_OBJECTS_SQL = """
WITH keys AS (""" + LIST_OBJECTS_SQL + """)
SELECT k.object_key, o.content, strlen(o.content)::BIGINT AS bytes, o.object_key IS NULL AS missing
FROM keys k LEFT JOIN stored_objects o ON k.object_key = o.object_key
"""

OBJECT_STORE_USAGE_SQL = """
SELECT split_part(object_key, '/', 1) AS prefix,
       date_trunc('month', timezone('UTC', last_modified))::DATE AS month,
       count(*) AS objects, sum(size_bytes)::BIGINT AS bytes, sum(size_bytes)::DOUBLE / 1024 AS kb
FROM stored_objects GROUP BY ALL
"""

PARSE_RUN_LOGS_SQL = """
WITH logs AS (
  SELECT object_key, string_split(content, chr(10)) AS lines FROM stored_objects
  WHERE starts_with(object_key, 'logs/') AND ends_with(object_key, '.csv') AND content IS NOT NULL),
numbered AS (
  SELECT object_key, unnest(lines) AS line, unnest(range(1, len(lines) + 1)) AS line_no FROM logs),
split AS (
  SELECT object_key, line_no::INT AS line_no, string_split(line, ', ') AS f FROM numbered WHERE line <> '')
SELECT object_key, line_no, f[1] AS name, TRY_CAST(f[2] AS INT) AS lineno,
       CASE WHEN len(f) >= 8 THEN array_to_string(f[3:len(f) - 5], ', ') END AS exc_info,
       timezone('UTC', try_strptime(f[len(f) - 4], '%Y-%m-%d %H:%M:%S')) AS logged_at,
       f[len(f) - 3] AS filename, f[len(f) - 2] AS funcname, TRY_CAST(f[len(f) - 1] AS INT) AS levelno,
       ltrim(f[len(f)]) AS message
FROM split
"""

RUN_LOG_ERROR_SUMMARY_SQL = """
WITH lines AS (""" + PARSE_RUN_LOGS_SQL + """)
SELECT timezone('UTC', logged_at)::DATE AS day, levelno,
       CASE WHEN contains(message, ':') THEN trim(split_part(message, ':', 1))
            ELSE trim(regexp_extract(message, '^\\s*(\\S*)', 1)) END AS kind,
       count(*) AS lines, count(*) FILTER (WHERE exc_info <> 'None') AS with_exception
FROM lines GROUP BY ALL
"""
