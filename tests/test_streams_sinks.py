import datetime
import glob
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pages import STATUS_URL, overview_values, status_page, wage_row

from payledger.plans import alerts, ledger_load, wage
from payledger.sinks import csv as csv_sink, store
from payledger.sources.tables import pages as read_pages, queue as read_queue, read_table
from payledger.operators import queue as queue_ops
from payledger.sources import objects
from payledger.streaming import alerts as alert_stream, arrivals, ingest, notices


def _split(df, path, key, parts):
    """Write ``df`` as ``parts`` files in ``key`` order, one file per stream trigger."""
    ordered = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(key)))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{path}/part{i:03d}")
    return f"{path}/part*"


def _key(rows):
    """Rows as a multiset (order and Decimal spelling do not matter)."""
    from collections import Counter
    return Counter(tuple(r) for r in rows)


def test_incremental_ingest_equals_batch_and_survives_restart_and_replay(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    pages, queue = read_pages(spark, root), read_queue(spark, root)
    src = _split(pages, f"{scratch}/pages", "page_id", 5)
    target, ckpt = f"{scratch}/ledger", f"{scratch}/ckpt"
    first = ingest.ingest_pages(spark, src, queue, target, ckpt, max_files_per_trigger=2)
    expected = _key(wage.ledger_columns(wage.load_pending_wages(queue, pages).rows).collect())
    assert _key(first.collect()) == expected
    again = ingest.ingest_pages(spark, src, queue, target, ckpt, max_files_per_trigger=2)  # restart: nothing new
    assert _key(again.collect()) == expected
    # Replay batch 0 with its own input (the first two files, two files per trigger).
    batch = spark.read.parquet(f"{scratch}/pages/part001", f"{scratch}/pages/part002")
    stream = ingest.PageIngest(spark, queue, target)
    stored = spark.read.parquet(f"{target}/transactions").count()
    stream.process_batch(batch, 0)
    assert spark.read.parquet(f"{target}/transactions").count() == stored
    assert _key(stream.current_ledger().transform(wage.ledger_columns).collect()) == expected
    advanced = stream.current_queue()
    load = wage.load_pending_wages(queue, pages)
    want_queue = queue_ops.mark_done(queue_ops.update_fto_type(queue, load.overview), load.rows.select("fto_no"))
    assert sorted(map(tuple, advanced.collect()), key=repr) == sorted(map(tuple, want_queue.collect()), key=repr)


def test_a_stream_run_writes_only_what_is_new(spark, scratch):
    source, ledger = f"{scratch}/arriving", f"{scratch}/ledger"
    orders = [f"CH3316016_010420FTO_{n}" for n in range(3)]
    queue = spark.createDataFrame([(o, 0, None) for o in orders], "fto_no string, done int, fto_type string")

    def arrive(n, *refs, order=None):
        html = status_page(overview_values(orders[n]), [wage_row(r) for r in refs])
        row = (n + 1, STATUS_URL.format(fto=order or orders[n]), html, datetime.datetime(2021, 1, n + 1), "s1")
        page = spark.createDataFrame([row], ingest.PAGE_SCHEMA)
        page.coalesce(1).write.parquet(f"{source}/part{n}")
        return page

    def tables():
        return {f: os.stat(f).st_mtime_ns for t in ("transactions", "banks", "wage_lists", "accounts", "stream/rows")
                for f in glob.glob(f"{ledger}/{t}/batch_id=*/*.parquet")}

    load = lambda pages: ledger_load.load_main_ledger(spark, queue, pages, ledger)
    load(arrive(0, "a", "b"))  # a batch load fills the tables first
    ingest.ingest_pages(spark, source + "/*", queue, ledger, f"{scratch}/ck")
    arrive(1, "c")
    before = tables()
    got = ingest.ingest_pages(spark, source + "/*", queue, ledger, f"{scratch}/ck")
    assert before.items() < tables().items()
    assert sorted(r.transact_ref_no for r in got.collect()) == ["a", "b", "c"]
    load(arrive(2, "d"))
    stored = spark.read.parquet(f"{ledger}/transactions").collect()
    assert sorted((r.transact_ref_no, r.batch_id.startswith("stream")) for r in stored) == [("a", False), ("b", False), ("c", True), ("d", False)]
    assert spark.read.parquet(f"{ledger}/accounts").count() == 1


def test_people_hear_of_a_rejected_payment_once(spark, scratch):
    people = spark.createDataFrame([(1, "Asha", "ch-16-016-001-0000001/1", "V", datetime.date(2021, 1, 1), 1), (2, "Binu", None, "V", datetime.date(2021, 1, 1), 1)],
                                   "person_id long, name string, jcn string, village string, enrolled_on date, camp_id long")
    pages = []
    for n, rows in enumerate(([wage_row("a", status="Rejected", reason="no account"), wage_row("b")],
                              [wage_row("a", status="Rejected", reason="later"), wage_row("b", status="REJECTED"), wage_row("", status="Rejected")],
                              [wage_row("a"), wage_row("b", status="Rejected")])):
        pages.append((n + 1, STATUS_URL.format(fto="CH3316016_010420FTO_1"), status_page(overview_values("X"), rows), datetime.datetime(2021, 1, 9 - n), "s1"))
    want = [(1, "a", "Asha", "CH-16-016-001-0000001/1", "No Account", 1), (1, "b", "Asha", "CH-16-016-001-0000001/1", None, 2)]
    for batches in (1, 4):
        src = _split(spark.createDataFrame(pages + pages[:1], ingest.PAGE_SCHEMA), f"{scratch}/n{batches}", "page_id", batches)
        for _ in range(2):  # the second run finds nothing new
            got = notices.notice_stream(spark, src, people, f"{scratch}/out{batches}", f"{scratch}/nck{batches}", 1).collect()
            assert sorted((r.person_id, r.transact_ref_no, r.name, r.jcn, r.rejection_reason, r.page_id) for r in got) == want


def test_streams_over_empty_tables(spark, data_dir, scratch):
    tables = {name: read_table(spark, f"{data_dir}/odd", name) for name in ("fto_pages", "alert_events", "enrolments", "alert_templates")}
    for name in ("fto_pages", "alert_events"):
        tables[name].limit(0).write.parquet(f"{scratch}/{name}/part0")
    events, pages = f"{scratch}/alert_events/*", f"{scratch}/fto_pages/*"
    assert alert_stream.render_stream(spark, events, tables["alert_templates"], f"{scratch}/a", f"{scratch}/ack").count() == 0
    assert arrivals.arrivals_stream(spark, pages, f"{scratch}/b", f"{scratch}/bck").count() == 0
    assert notices.notice_stream(spark, pages, tables["enrolments"], f"{scratch}/c", f"{scratch}/cck").count() == 0


def test_streamed_alerts_each_event_once(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    events = read_table(spark, root, "alert_events")
    templates = read_table(spark, root, "alert_templates")
    src = _split(events, f"{scratch}/events", "raised_at", 4)  # arrival order is not id order
    out = alert_stream.render_stream(spark, src, templates, f"{scratch}/out", f"{scratch}/ck", 1)
    expected = alerts.render(alerts.distinct_events(events), templates)
    assert _key(out.collect()) == _key(expected.collect())
    assert out.count() == out.select("event_id").distinct().count()
    # Restart with a new file of repeated events: nothing is rendered twice.
    events.limit(20).write.parquet(f"{scratch}/events/part999")
    again = alert_stream.render_stream(spark, src, templates, f"{scratch}/out", f"{scratch}/ck", 1)
    assert _key(again.collect()) == _key(expected.collect())


def test_page_arrivals_count_late_rows_in_their_day(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    pages = read_pages(spark, root)
    src = _split(pages.select("page_id", "url", "fetched_at"), f"{scratch}/p", "page_id", 3)
    got = arrivals.arrivals_stream(spark, src, f"{scratch}/keys", f"{scratch}/ck", 1)
    want = (pages.groupBy(F.to_date("fetched_at").alias("fetch_day"))
            .agg(F.count_distinct("page_id").alias("pages"), F.count_distinct("url").alias("urls")))
    assert _key(got.collect()) == _key(want.collect())


def test_csv_round_trip_keeps_spaces_quotes_commas_and_new_lines(spark, scratch):
    # Made-up values chosen to break naive CSV handling.
    values = [(" lead", 'say "hi"', "a,b"), ("line\nbreak", "trail ", ""), (None, "x", "\\back")]
    df = spark.createDataFrame(values, "a string, b string, c string")
    csv_sink.write_csv(df, f"{scratch}/csv")
    csv_sink.write_csv(df.limit(1), f"{scratch}/csv2")
    csv_sink.write_csv(df, f"{scratch}/csv2")  # an earlier dataset is fully replaced
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])
    for path in (f"{scratch}/csv", f"{scratch}/csv2"):
        back = csv_sink.read_csv(spark, path, schema).collect()
        norm = [tuple("" if v is None else v for v in r) for r in values]
        assert sorted(tuple("" if v is None else v for v in r) for r in back) == sorted(norm)


def test_stage_csv_replaces_only_rerun_stages(spark, scratch):
    from payledger.plans.discovery import write_stage_csv

    first = spark.createDataFrame([("sb", "F1", "u1"), ("pb", "F2", 'u,"2"')], "stage string, fto_no string, url string")
    write_stage_csv(spark, first, f"{scratch}/stages", ["sb", "pb"], f"{scratch}/stg1")
    rerun = spark.createDataFrame([("pp", "F3", "u3")], "stage string, fto_no string, url string")
    back = write_stage_csv(spark, rerun, f"{scratch}/stages", ["pp", "sb"], f"{scratch}/stg2")
    assert sorted(tuple(r) for r in back.collect()) == [("pb", "F2", 'u,"2"'), ("pp", "F3", "u3")]


def test_published_logs_leave_the_object_table_once_a_copy_is_good(spark, scratch):
    rows = [("logs/a.csv", "abc"), ("logs/empty.csv", None), ("logs/a.txt", "x"), ("exports/a.csv", "y")]
    df = spark.createDataFrame(rows, "object_key string, content string")
    with open(f"{scratch}/blocked", "w") as fh:
        fh.write("a file where a folder is needed")
    left = {}
    for name, targets in (("one good copy", ["blocked", "ok"]), ("no good copy", ["blocked"])):
        objects.move_run_logs(df, [f"{scratch}/{t}" for t in targets], name.replace(" ", "_"), f"{scratch}/{name}")
        left[name] = sorted(r.object_key for r in store.read_current(spark, f"{scratch}/{name}", df.schema).collect())
    assert left == {"one good copy": ["exports/a.csv", "logs/a.txt", "logs/empty.csv"], "no good copy": sorted(r[0] for r in rows)}
