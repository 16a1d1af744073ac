"""Versioned tables on shared storage.

Parquet has no UPDATE and no multi-table transaction, and overwriting a
path that the same job reads destroys the input. So a table is a folder of
numbered versions, ``<table>/v=00000001/``; a job writes the next version
and readers take the newest one that finished (it has a ``_SUCCESS``
marker). Writing a new version is the switch: while a run fails, readers
keep seeing the previous version, and no table is ever left empty.

Append-only facts are instead partitioned by ``batch_id``; writing a batch
replaces only that batch's partition, so replaying a batch changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "v="
MOST_TOGETHER = 8


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def versions(spark: SparkSession, table: str) -> list[int]:
    """Finished versions of a table, oldest first."""
    done = []
    for name in list_children(spark, table):
        number = name[len(VERSION_PREFIX):]
        if name.startswith(VERSION_PREFIX) and number.isdigit() and exists(spark, f"{table}/{name}/_SUCCESS"):
            done.append(int(number))
    return sorted(done)


def current_path(spark: SparkSession, table: str) -> str | None:
    found = versions(spark, table)
    return f"{table}/{VERSION_PREFIX}{found[-1]:08d}" if found else None


def read_current(spark: SparkSession, table: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The newest finished version; an empty frame of ``schema`` if none."""
    path = current_path(spark, table)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(path) if fmt != "parquet" else spark.read.parquet(path)


def write_version(df: DataFrame, table: str, fmt: str = "parquet", number: int | None = None, **options) -> str:
    """Write ``df`` as the next version, or as version ``number``, and return its path.

    The previous version stays untouched, so ``df`` may be computed from it.
    """
    spark = df.sparkSession
    if number is None:
        number = 1 + max([int(n[len(VERSION_PREFIX):]) for n in list_children(spark, table)
                          if n.startswith(VERSION_PREFIX) and n[len(VERSION_PREFIX):].isdigit()], default=0)
    path = f"{table}/{VERSION_PREFIX}{number:08d}"
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    return path


def write_batch(df: DataFrame, table: str, batch_id: str) -> None:
    """Write one batch of an append-only fact table, replacing only that batch.

    Rows land in ``<table>/batch_id=<id>/``; dynamic partition overwrite
    makes a replayed batch a no-op in effect, while other batches stay.
    """
    from pyspark.sql import functions as F

    (df.withColumn("batch_id", F.lit(batch_id)).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(table))


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batches written so far, without their ids; no rows if there is none or all were empty."""
    if not exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def append_new(rows: DataFrame, table: str, keys: Sequence[str], batch_id: str | None = None) -> None:
    """Append the rows whose keys aren't stored yet, as a batch of its own.

    Loading the same rows again, or again after a failure, adds nothing twice;
    a repeated ``batch_id`` replaces what it wrote before. Of the stored rows only
    the keys are read, and only from files that reach into the range of the new
    ones' first key. ``rows`` should be written or checkpointed, as they are read twice.
    """
    from pyspark.sql import functions as F

    low, high = rows.agg(F.min(keys[0]), F.max(keys[0])).first()
    if low is None:
        return
    batch_id = batch_id or uuid.uuid4().hex
    stored = read_batches(rows.sparkSession, table, T.StructType(list(rows.schema) + [T.StructField("batch_id", T.StringType())]))
    near = stored.where((F.col("batch_id") != batch_id) & F.col(keys[0]).between(F.lit(low), F.lit(high))).select(*keys)
    write_batch(rows.join(near, list(keys), "left_anti").select(*rows.columns), table, batch_id)


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage through the cluster's checkpoint folder (reliable storage)."""
    spark = df.sparkSession
    from payledger.session import work_dir

    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark) + "/rdd-checkpoints")
    return df.checkpoint(eager=True)


def run_together(steps) -> dict:
    """Run independent write steps as concurrent Spark jobs; each returns (name, path).

    Spark schedules jobs from several driver threads side by side, which
    hides the fixed cost of many small writes. Every step is awaited before
    the first failure, if any, is raised. At most ``MOST_TOGETHER`` run at a time.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(len(steps), MOST_TOGETHER))) as pool:
        futures = [pool.submit(step) for step in steps]
        results, errors = {}, []
        for f in futures:
            try:
                name, path = f.result()
                results[name] = path
            except Exception as exc:
                errors.append(exc)
    if errors:
        raise errors[0]
    return results
