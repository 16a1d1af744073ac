"""Texts of an Arrow batch, in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from payledger.operators.batches import spans

STEP_BYTES = 4 << 20


def portions(texts: pa.Array, step: int = STEP_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts of a bounded total length (a longer text stands alone), copied from Arrow part by part."""
    for start, count in spans(texts, step):
        yield utf8(texts.slice(start, count))


def utf8(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()
