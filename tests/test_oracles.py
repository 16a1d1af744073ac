"""Jobs compared with reference SQL run in DuckDB over the same stored tables."""

import datetime
from decimal import Decimal

import duckdb
import pytest

from payledger.operators import queue as queue_ops
from payledger.plans import alerts, enrolment, reports, tracking, wage
from payledger.sources import objects, seeds
from payledger.sources.tables import INPUT_TABLES

CASES = [
    (wage.scan_pending_queue_job, wage.PENDING_ORDERS_SQL),
    (wage.build_detail_urls_job, wage.DETAIL_URLS_SQL),
    (wage.resolve_pages_job, wage.RESOLVE_PAGES_SQL),
    (tracking.queue_progress_job, queue_ops.QUEUE_PROGRESS_SQL),
    (objects.list_objects_job, objects.LIST_OBJECTS_SQL),
    (objects.read_objects_job, objects.READ_OBJECTS_SQL),
    (objects.object_store_usage_job, objects.OBJECT_STORE_USAGE_SQL),
    (objects.parse_run_logs_job, objects.PARSE_RUN_LOGS_SQL),
    (objects.run_log_error_summary_job, objects.RUN_LOG_ERROR_SUMMARY_SQL),
    (alerts.filter_trailing_days_job, alerts.TRAILING_DAYS_SQL),
    (enrolment.load_enrolment_job, enrolment.LOAD_ENROLMENT_SQL),
    (seeds.scan_url_json_job, seeds.SCAN_URL_JSON_SQL),
    (reports.page_fetch_freshness_job, reports.PAGE_FETCH_FRESHNESS_SQL),
    (reports.unchanged_refetches_job, reports.UNCHANGED_REFETCHES_SQL),
]


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    got = _rows(job(spark, root).collect())
    want = _rows(_duck(root, sql))
    assert got == want
