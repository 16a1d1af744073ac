"""Alert events rendered from the message catalogue, and trailing-window filters."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger.functions.time import utc_date
from payledger.sources.tables import read_table

# A placeholder in a template: a name between braces.
PLACEHOLDER = r"\{[^{}]+\}"
# Text of a template split into placeholders, brace-free runs and lone braces.
TEMPLATE_TOKEN = r"(\{[^{}]+\}|[^{]+|\{)"
DEFAULT_END = date(2021, 3, 31)
DEFAULT_DAYS = 30


def _names(template: Column) -> Column:
    return F.transform(F.regexp_extract_all(template, F.lit(PLACEHOLDER), 0),
                       lambda p: F.substring(p, 2, 1 << 30).substr(F.lit(1), F.length(p) - 2))


def fill_template(template: Column, params: Column) -> Column:
    """Replace every {name} by params[name] in one pass: values are inserted literally."""
    tokens = F.regexp_extract_all(template, F.lit(TEMPLATE_TOKEN), 1)
    return F.array_join(F.transform(tokens, lambda t: F.when(
        t.rlike(r"^\{[^{}]+\}$"),
        F.element_at(params, F.substring(t, 2, 1 << 30).substr(F.lit(1), F.length(t) - 2)),
    ).otherwise(t)), "")


def _covered(template: Column, params: Column) -> Column:
    return F.forall(_names(template), lambda n: F.map_contains_key(params, n)
                    & F.element_at(params, n).isNotNull())


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id; rows repeated whole are copies."""
    return events.groupBy("event_id").agg(
        F.first(F.struct("raised_at", "code", "params")).alias("e")).select("event_id", "e.*")


def message_catalogue(templates: DataFrame) -> DataFrame:
    """The templates keyed by code; the planner broadcasts them if it measures them as small."""
    return templates.select("code", F.col("subject").alias("_s"), F.col("body").alias("_b"))


def render(events: DataFrame, templates: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Each event with its subject and body filled in; ok is false for unknown
    codes or missing placeholder values, with subject and body NULL.
    ``catalogue`` is :func:`message_catalogue` of ``templates`` when the
    caller has it already (a stream renders many batches with one)."""
    if catalogue is None:
        catalogue = message_catalogue(templates)
    params = F.coalesce(F.col("params"), F.create_map().cast("map<string,string>"))
    joined = events.join(catalogue, "code", "left").withColumn("_p", params)
    ok = (F.col("_s").isNotNull() & _covered(F.col("_s"), F.col("_p"))
          & _covered(F.col("_b"), F.col("_p")))
    return joined.select(
        "event_id", "code",
        F.when(ok, fill_template(F.col("_s"), F.col("_p"))).alias("subject"),
        F.when(ok, fill_template(F.col("_b"), F.col("_p"))).alias("body"),
        F.coalesce(ok, F.lit(False)).alias("ok"))


def trailing_days(events: DataFrame, end: date = DEFAULT_END, days: int = DEFAULT_DAYS) -> DataFrame:
    """Rows whose UTC raised_at date lies from ``end - days`` to ``end``, both included."""
    day = utc_date(events, "raised_at")
    return events.where(day.between(F.lit(end - timedelta(days=days)), F.lit(end)))


def repeated_alerts(events: DataFrame) -> DataFrame:
    """Alerts (a code with the stage it names) raised on two or more days in a row, one row per unbroken run of days."""
    stage = F.try_element_at(F.col("params"), F.lit("stage"))
    days = events.groupBy("code", stage.alias("stage"), utc_date(events, "raised_at").alias("day")).agg(
        F.count_distinct("event_id").alias("events")).where("day is not null")
    # An alert has at most one row a day here. Within a run, the day less its number in order stays the same.
    number = F.row_number().over(Window.partitionBy("code", "stage").orderBy("day"))
    runs = days.withColumn("start", F.date_sub("day", number)).groupBy("code", "stage", "start").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days"), F.sum("events").alias("events"))
    return runs.where("days >= 2").drop("start")


def repeated_alerts_job(spark, root) -> DataFrame:
    return repeated_alerts(read_table(spark, root, "alert_events"))


def render_alerts_job(spark, root) -> DataFrame:
    events = distinct_events(read_table(spark, root, "alert_events"))
    return render(events, read_table(spark, root, "alert_templates"))


def filter_trailing_days_job(spark, root, end: date = DEFAULT_END, days: int = DEFAULT_DAYS) -> DataFrame:
    return trailing_days(read_table(spark, root, "alert_events"), end, days).select(
        "event_id", "raised_at", "code")


# Reference SQL (DuckDB) for the default trailing window (2021-03-01 to 2021-03-31).
TRAILING_DAYS_SQL = """
SELECT event_id, raised_at, code FROM alert_events
WHERE timezone('UTC', raised_at)::DATE BETWEEN DATE '2021-03-01' AND DATE '2021-03-31'
"""
