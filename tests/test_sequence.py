import datetime
import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from payledger.operators.sequence import max_before, previous_in_order


def _rows(seed):
    # Made-up fetch rows: one key holds most rows, some keys and values are NULL.
    rng = random.Random(seed)
    base = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    rows = []
    for i in range(600):
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c", None])
        at = base + datetime.timedelta(minutes=rng.randrange(200))
        value = None if rng.random() < 0.1 else rng.randrange(5)
        rows.append((key, at, i, value))
    return rows


def _narrow(spark, ranges=13, batch=7):
    # Many ranges and tiny Arrow batches, so cuts fall inside keys and batches.
    spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))


def _restore(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("ranges,batch", [(1, 10000), (5, 1), (13, 7), (64, 3)])
def test_previous_in_order_matches_lag(spark, ranges, batch):
    df = spark.createDataFrame(_rows(1), "k string, at timestamp, id long, v int")
    w = Window.partitionBy("k").orderBy("at", "id")
    want = sorted(df.select("id", F.lag("v").over(w).alias("p"), F.lag("id").over(w).alias("pid"),
                            (F.row_number().over(w) > 1).alias("f")).collect())
    _narrow(spark, ranges, batch)
    try:
        got = previous_in_order(df, ["k"], ["at", "id"], ["v", "id"])
        got = sorted(got.select("id", "prev_v", "prev_id", "prev_found").collect())
    finally:
        _restore(spark)
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_previous_in_order_descending_gives_next_row(spark):
    df = spark.createDataFrame(_rows(2), "k string, at timestamp, id long, v int")
    w = Window.partitionBy("k").orderBy("at", "id")
    want = sorted(df.select("id", F.lead("at").over(w).alias("n")).collect())
    _narrow(spark)
    try:
        got = previous_in_order(df, ["k"], ["at", "id"], ["at"], prefix="next_", descending=True)
        got = sorted(got.select("id", "next_at").collect())
    finally:
        _restore(spark)
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


@pytest.mark.parametrize("ranges,batch", [(1, 10000), (5, 1), (13, 7), (64, 3)])
def test_max_before_matches_running_max(spark, ranges, batch):
    df = spark.createDataFrame(_rows(3), "k string, at timestamp, id long, v int")
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = sorted(df.select("id", F.max("at").over(w).alias("m"), F.max("v").over(w).alias("mv")).collect())
    _narrow(spark, ranges, batch)
    try:
        at = max_before(df, ["k"], ["id"], "at", out="m").select("id", "m")
        mv = max_before(df, ["k"], ["id"], "v", out="mv").select("id", "mv")
        got = sorted(at.join(mv, "id").collect())
    finally:
        _restore(spark)
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_previous_in_order_without_exchange_reuse(spark):
    df = spark.createDataFrame(_rows(4), "k string, at timestamp, id long, v int")
    w = Window.partitionBy("k").orderBy("at", "id")
    want = sorted(df.select("id", F.lag("v").over(w).alias("p")).collect())
    _narrow(spark)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = sorted(previous_in_order(df, ["k"], ["at", "id"], ["v"]).select("id", "prev_v").collect())
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
        _restore(spark)
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_max_before_keeps_fractions(spark):
    rows = [("a", i, v) for i, v in enumerate([0.5, None, 2.25, 1.75, -3.5])] + [(None, 9, 1.5)]
    df = spark.createDataFrame(rows, "k string, id long, v double")
    got = sorted((r.id, r.m) for r in max_before(df, ["k"], ["id"], "v", out="m").collect())
    assert got == [(0, None), (1, 0.5), (2, 0.5), (3, 2.25), (4, 2.25), (9, None)]
