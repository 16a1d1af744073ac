"""Arrow batches in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def spans(texts: pa.Array, step: int) -> Iterator[tuple[int, int]]:
    """Start and number of consecutive texts of at most ``step`` bytes in all; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = before = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, before + step, side="right")))
        yield start, stop - start
        start, before = stop, int(ends[stop - 1])
