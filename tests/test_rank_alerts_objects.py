import datetime
import random

from hypothesis import given, settings, strategies as st

from payledger.operators.rank import top_k_rank
from payledger.plans import alerts
from payledger.sources import objects


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 40), st.one_of(st.none(), st.integers(0, 6))),
                max_size=60, unique_by=lambda t: (t[0], t[1])))
def test_salted_top_k_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, key int, v int")
    got = sorted((r.g, r.key, r.rank) for r in top_k_rank(df, "g", "key", "v", 3, salts=4).collect())
    want = []
    for g, key, v in rows:
        larger = sum(1 for g2, _, v2 in rows if g2 == g and v is not None and v2 is not None and v2 > v)
        if v is None:
            larger = sum(1 for g2, _, v2 in rows if g2 == g and v2 is not None)
        if larger + 1 <= 3:
            want.append((g, key, larger + 1))
    assert got == sorted(want)


def test_render_is_literal_and_flags_missing_values(spark):
    # Made-up alert events and templates for the test.
    events = spark.createDataFrame(
        [(1, None, "2", {"stage": "{date}", "date": "x"}), (1, None, "2", {"stage": "{date}", "date": "x"}),
         (2, None, "404", {}), (3, None, "2", None), (4, None, "5", {"count": "3", "table": "t", "date": "d", "extra": "e"})],
        "event_id long, raised_at timestamp, code string, params map<string,string>")
    templates = spark.createDataFrame([("2", "No orders at {stage}", "Stage {stage} was empty."),
                                       ("5", "{count} rows", "{count} rows to {table} on {date}.")],
                                      "code string, subject string, body string")
    got = {r.event_id: (r.subject, r.body, r.ok)
           for r in alerts.render(alerts.distinct_events(events), templates).collect()}
    assert got == {1: ("No orders at {date}", "Stage {date} was empty.", True), 2: (None, None, False),
                   3: (None, None, False), 4: ("3 rows", "3 rows to t on d.", True)}


def test_run_log_lines_split_from_both_ends(spark):
    # A made-up run log: the exception field itself holds the separator.
    content = ("spider, 12, Traceback (most recent call last), File x, 2021-01-15 11:01:24, a.py, parse, 40, "
               "     Parse error: u\n\nspider, 3, None, 2021-01-15 23:59:59, a.py, run, 20, Spider closed")
    df = spark.createDataFrame([("logs/2021/01/log_2021-01-15 12:20:23.csv", None, len(content), content),
                                ("exports/x.csv", None, 1, "a")],
                               "object_key string, last_modified timestamp, size_bytes long, content string")
    rows = objects.parse_run_logs(df).orderBy("line_no").collect()
    assert [(r.line_no, r.name, r.lineno, r.exc_info, r.levelno, r.message) for r in rows] == [
        (1, "spider", 12, "Traceback (most recent call last), File x", 40, "Parse error: u"),
        (3, "spider", 3, "None", 20, "Spider closed")]
    assert rows[1].logged_at == datetime.datetime(2021, 1, 15, 23, 59, 59)
    summary = {(r.day, r.levelno, r.kind): (r.lines, r.with_exception)
               for r in objects.run_log_error_summary(objects.parse_run_logs(df)).collect()}
    assert summary == {(datetime.date(2021, 1, 15), 40, "Parse error"): (1, 1),
                       (datetime.date(2021, 1, 15), 20, "Spider"): (1, 0)}


def test_list_objects_each_once_without_markers_or_empty(spark):
    df = spark.createDataFrame(
        [("logs/a.csv", None, 5), ("logs/_b.csv", None, 5), ("logs/c.csv", None, 0), ("exports/x/_SUCCESS", None, 0),
         ("exports/y.csv", None, 3), ("tmp/z.csv", None, 3), ("logs/d.CSV", None, 3)],
        "object_key string, last_modified timestamp, size_bytes long")
    got = sorted(r.object_key for r in objects.list_objects(df, prefixes=("logs/", "logs/", "exports/")).collect())
    assert got == ["exports/y.csv", "logs/a.csv"]
