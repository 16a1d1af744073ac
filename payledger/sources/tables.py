"""Readers for the stored input tables.

Each input is one Parquet dataset under a root folder, named after the
table. Reads are lazy: Catalyst prunes columns and pushes filters into the
scan, so callers select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "fto_pages", "fto_queue", "seed_files", "stored_objects", "alert_events",
    "enrolments", "alert_templates", "fto_stages", "block_directory", "call_scripts",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored fetches: page_id, url, html, fetched_at, server."""
    return read_table(spark, root, "fto_pages")


def queue(spark: SparkSession, root: str) -> DataFrame:
    """The work queue: fto_no, done, fto_type."""
    return read_table(spark, root, "fto_queue")


def stream_path(root: str, name: str) -> str:
    """A path a file stream can read for one stored table.

    A file stream source needs a directory or a glob; a one-character class
    (``fto_page[s].parquet``) turns the table's path into a glob matching
    exactly that dataset, whether it is a single file or a folder.
    """
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"
