"""UTC calendar values of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.functions.text import _col


def utc_wall(df: DataFrame, c) -> Column:
    """The UTC wall-clock time of a timestamp, as timestamp_ntz."""
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(c).cast("timestamp_ntz"))


def utc_date(df: DataFrame, c) -> Column:
    return F.to_date(utc_wall(df, c))


def utc_time(df: DataFrame, c) -> Column:
    """HH:mm:ss in UTC."""
    return F.date_format(utc_wall(df, c), "HH:mm:ss")


def utc_month(df: DataFrame, c) -> Column:
    """First day of the UTC month."""
    return F.trunc(utc_date(df, c), "month")


def utc_timestamp_from_text(df: DataFrame, c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text holding a UTC wall-clock time into a timestamp (NULL if unparsable)."""
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    wall = F.try_to_timestamp(_col(c), F.lit(fmt)).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), wall).cast("timestamp")
