"""Bounded, repeatable training samples and score calibration for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Ids fall evenly on so many places, enough to pick single rows of a class of any size.
PLACES = 1 << 62
#: A sample has about this many rows at most, of so many classes; no corpus has more languages.
MOST_ROWS, MOST_CLASSES = 80_000, 10_000


def fold_of(doc_id: str | Column, folds: int) -> Column:
    """Fold of a row: crc32 of its id written as text, modulo ``folds`` (null id: null)."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(column.cast("string")), F.lit(folds))


def places_of(count: int, wanted: int) -> int:
    """On how many places a row has to fall so that about ``wanted`` of ``count`` do."""
    return PLACES * min(wanted, count) // count


def sample_per_class(rows: DataFrame, id_col: str, class_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` ids of each class, chosen by a hash of the id.

    Rows with a null id or class are left out, repeated rows count once. A
    class with fewer rows is taken whole. Many classes share ``MOST_ROWS``
    evenly, so the sample has a bound that doesn't grow with the input and may
    be broadcast. Column ``weight`` says how many rows of the class a chosen one
    stands for.
    """
    known = rows.select(id_col, class_col).dropna().dropDuplicates()
    counts = known.groupBy(class_col).count().orderBy(F.desc("count"), class_col).limit(MOST_CLASSES).collect()
    wanted = min(per_class, MOST_ROWS // max(len(counts), 1))
    shares = rows.sparkSession.createDataFrame([(r[class_col], places_of(r["count"], wanted)) for r in counts],
                                               StructType([known.schema[class_col], StructField("places", LongType())]))
    place = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(PLACES))
    return (known.join(F.broadcast(shares), class_col).filter(place < F.col("places"))
            .select(id_col, class_col, (F.lit(float(PLACES)) / F.col("places")).alias("weight")))


def training_texts(documents: DataFrame, labels: DataFrame, label_col: str, folds: int, held_out: int,
                   per_class: int) -> DataFrame:
    """``doc_id, text, label, weight`` of a bounded sample of the labelled documents outside the held-out fold."""
    open_labels = labels.filter(fold_of("doc_id", folds) != held_out)
    chosen = sample_per_class(open_labels, "doc_id", label_col, per_class)
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col(label_col).alias("label"), "weight"))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights (last one: intercept) of a logistic fit by Newton steps, each row counting ``weight`` times."""
    design = np.column_stack([x, np.ones(len(y))])
    w = np.zeros(design.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (weight * (p - y)) + ridge * w
        hessian = (design * (weight * p * (1 - p) + 1e-9)[:, None]).T @ design + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def apply_logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.column_stack([x, np.ones(len(x))]) @ w, -30, 30)))
