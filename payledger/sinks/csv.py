"""CSV datasets that read back exactly what was written.

Spark's CSV defaults trim values and escape quotes with a backslash; these
options double quotes instead, keep surrounding white space and quote
values holding new lines, so a dataset read back with :func:`read_csv`
gives the same strings (NULL and '' both come back as '').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "true",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": None,
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    writer = df.write.mode(mode).options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.options(**{k: v for k, v in READ_OPTIONS.items() if v is not None})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_partitioned_versions(df: DataFrame, path: str, key: str, values, staging: str) -> None:
    """Write one CSV dataset per ``key`` value, replacing only the given values.

    ``df`` is first written once to ``staging`` (partitioned by ``key``), so
    every per-value write below reads only its own partition. Each value
    gets a new version folder ``<path>/<key>=<value>/v=N``; a value with no
    rows gets an empty version, which clears it, while values not given
    keep their earlier versions.
    """
    from pyspark.sql import functions as F

    from payledger.sinks import store

    spark = df.sparkSession
    df.write.mode("overwrite").partitionBy(key).parquet(staging)
    staged = spark.read.schema(df.schema).parquet(staging)  # without rows there is no file to take it from
    for value in values:
        part = staged.where(F.col(key) == value).select(*df.columns)
        store.write_version(part, f"{path}/{key}={value}", fmt="csv", **WRITE_OPTIONS)


def read_partitioned_versions(spark: SparkSession, path: str, key: str, schema) -> DataFrame:
    """The current version of every ``key`` folder under ``path``, as one frame."""
    from payledger.sinks import store

    paths = []
    for name in store.list_children(spark, path):
        if name.startswith(f"{key}="):
            current = store.current_path(spark, f"{path}/{name}")
            if current:
                paths.append(current)
    if not paths:
        return spark.createDataFrame([], schema)
    return read_csv(spark, paths[0], schema) if len(paths) == 1 else \
        spark.read.options(**{k: v for k, v in READ_OPTIONS.items() if v is not None}).schema(schema).csv(paths)
