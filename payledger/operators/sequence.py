"""Values of earlier rows in an order, without sorting a key in one task.

A window ``partitionBy(key).orderBy(...)`` sorts every row of a key in one
task, so a url fetched millions of times (or a payment seen on every fetch
of a hot page) becomes a straggler that no number of executors can split.
The operators here give the same answers with the work spread by range:

1. ``repartitionByRange(key, order)`` cuts the sorted sequence of all rows
   into contiguous ranges, splitting a hot key over as many tasks as its
   size needs; ``sortWithinPartitions`` orders each range.
2. One Arrow pass per range computes the answer from rows inside the range
   and marks each range's first and last row.
3. Only a range's first run of rows (its first key) can depend on rows of
   earlier ranges. The edges of all ranges, at most two rows per shuffle
   partition (a bound set by the plan, not by the data), give each range
   start its correction, which is broadcast and joined back.

Both uses of the ranged rows read one exchange that Spark reuses, so they
see the same ranges (with exchange reuse switched off, the ranged rows are
checkpointed instead). Rows must be unique on ``keys + order``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, StructField, StructType

FIRST = "_range_first"
LAST = "_range_last"


def _same_as_previous(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Per row of ``table``: does its key equal (nulls equal) the row before.
    Row 0 compares with nothing and is False."""
    n = table.num_rows
    same = np.zeros(n, dtype=bool)
    if n < 2:
        return same
    acc = np.ones(n - 1, dtype=bool)
    for k in keys:
        col = table.column(k).combine_chunks()
        a, b = col.slice(1), col.slice(0, n - 1)
        eq = pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(pc.is_null(a), pc.is_null(b)))
        acc &= np.asarray(eq.to_numpy(zero_copy_only=False), dtype=bool)
    same[1:] = acc
    return same


def _sort_columns(keys: Sequence[str], order: Sequence[str], descending: bool) -> list[Column]:
    by_order = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in order]
    return [F.col(k).asc_nulls_first() for k in keys] + by_order


def _ranges(df: DataFrame, keys, order, descending: bool, extra: list[StructField], per_batch) -> DataFrame:
    """Sort ``df`` into key/order ranges and run ``per_batch`` over each range.

    ``per_batch(table, state) -> (arrays, state)`` sees the batch prefixed by
    the previous batch's last row (row 0, or None at a range start is
    signalled by ``state is None``) and returns one array per ``extra``
    field for the batch's own rows. Range first/last flags are appended.
    """
    cols = _sort_columns(keys, order, descending)
    # A fixed range count: adaptive execution never coalesces it, so both
    # reads of the reused exchange see the same ranges. Clusters that size
    # shuffles through adaptive coalescing set a large initial count; use it.
    conf = df.sparkSession.conf
    initial = conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    n = int(initial or conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    if conf.get("spark.sql.exchange.reuse", "true").lower() == "false":
        # Without exchange reuse each branch would sample its own ranges;
        # a reliable checkpoint fixes one set of ranges for both.
        from payledger.sinks.store import checkpoint

        ranged = checkpoint(ranged)
    schema = StructType(list(df.schema.fields) + extra + [
        StructField(FIRST, BooleanType(), False), StructField(LAST, BooleanType(), False)])
    arrow_schema = pa.schema([pa.field(f.name, to_arrow_type(f.dataType), f.nullable) for f in schema.fields])

    def run(batches):
        state, held, prev_row = None, None, None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            table = pa.Table.from_batches([batch])
            ext = table if prev_row is None else pa.concat_tables([prev_row, table.cast(prev_row.schema)])
            arrays, new_state = per_batch(ext, state)
            n = batch.num_rows
            first = np.zeros(n, dtype=bool)
            first[0] = state is None
            last = np.zeros(n, dtype=bool)
            if held is not None:
                yield held
            held = (list(batch.columns) + arrays + [pa.array(first), pa.array(last)])
            held = pa.RecordBatch.from_arrays(held, schema=arrow_schema)
            state, prev_row = new_state, table.slice(n - 1, 1)
        if held is not None:
            flags = np.zeros(held.num_rows, dtype=bool)
            flags[-1] = True
            yield pa.RecordBatch.from_arrays(list(held.columns[:-1]) + [pa.array(flags)], schema=arrow_schema)

    return ranged.mapInArrow(run, schema)


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                      prefix: str = "prev_", descending: bool = False) -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: its value on the row just
    before among rows with equal ``keys``, ordered by ``order`` (reversed when
    ``descending``, which gives the next row instead), and ``prefix + 'found'``,
    false on a key's first row. Null keys group together, as in a window."""
    keys, order, carry = list(keys), list(order), list(carry)
    found = f"{prefix}found"
    types = {f.name: f.dataType for f in df.schema.fields}
    extra = [StructField(f"{prefix}{c}", types[c], True) for c in carry] + [StructField(found, BooleanType(), False)]

    def per_batch(ext: pa.Table, state):
        same = _same_as_previous(ext, keys)
        skip = 0 if state is None else 1
        own_same = same[skip:]
        arrays = []
        for c in carry:
            col = ext.column(c).combine_chunks()
            prev = col.slice(0, len(col) - 1) if skip else pa.concat_arrays(
                [pa.nulls(1, col.type), col.slice(0, len(col) - 1)])
            arrays.append(pc.if_else(pa.array(own_same), prev, pa.nulls(len(prev), col.type)))
        arrays.append(pa.array(own_same))
        return arrays, True

    marked = _ranges(df, keys, order, descending, extra, per_batch)

    # A range's first row takes the previous range's last row when its key
    # continues across the cut: found by ordering the range edges.
    edges = marked.where(F.col(FIRST) | F.col(LAST)).select(*keys, *order, *carry, FIRST, LAST)
    w = Window.partitionBy(*keys).orderBy(*_sort_columns([], order, descending), F.col(LAST).asc())
    fix = edges.select(*keys, *order, FIRST, *[F.lag(c).over(w).alias(f"_fix_{c}") for c in carry],
                       F.lag(LAST).over(w).alias("_fix_found"))
    fix = fix.where(F.col(FIRST) & F.col("_fix_found")).select(
        *[F.col(c).alias(f"_at_{c}") for c in keys + order], *[f"_fix_{c}" for c in carry], "_fix_found")

    cond = [F.col(k).eqNullSafe(F.col(f"_at_{k}")) for k in keys] + [F.col(o) == F.col(f"_at_{o}") for o in order]
    joined = marked.join(F.broadcast(fix), cond, "left")
    out = list(df.columns)
    out += [F.coalesce(f"{prefix}{c}", f"_fix_{c}").alias(f"{prefix}{c}") for c in carry]
    out.append((F.col(found) | F.col("_fix_found").isNotNull()).alias(found))
    return joined.select(*out)


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
               out: str = "max_before") -> DataFrame:
    """Add ``out``: the largest non-null ``value`` (a timestamp, an integer below
    2**53 or a finite float) over the earlier rows of the same ``keys`` in
    ``order``; NULL when there is none.
    Equal to ``max(value) over (partition by keys order by order rows between
    unbounded preceding and 1 preceding)``."""
    keys, order = list(keys), list(order)
    types = {f.name: f.dataType for f in df.schema.fields}
    starts = [f"_start_{o}" for o in order]
    extra = [StructField(out, types[value], True), StructField("_through", types[value], True)] + [
        StructField(s, types[o], True) for s, o in zip(starts, order)]

    def per_batch(ext: pa.Table, state):
        # state: (running max of the open key, is it the range's first key,
        #         order values of the range's first row)
        same = _same_as_previous(ext, keys)
        skip = 0 if state is None else 1
        own = ext.slice(skip)
        n = own.num_rows
        col = own.column(value).combine_chunks()
        vtype = col.type
        ints = pc.cast(col, pa.int64()) if pa.types.is_timestamp(vtype) else col
        vals = np.asarray(pc.fill_null(pc.cast(ints, pa.float64()), -np.inf).to_numpy(zero_copy_only=False))
        own_same = same[skip:]
        carried, head, start = (-np.inf, True, None) if state is None else state
        if start is None:
            start = [own.column(o)[0] for o in order]
        # Runs of equal keys; run 0 is the key left open by the previous
        # batch (present only when the first row continues it).
        run_id = np.cumsum(~own_same)
        groups = np.concatenate([[0], run_id])
        seeded = pd.Series(np.concatenate([[carried], vals])).groupby(groups).cummax().to_numpy()
        through = seeded[1:]
        before = np.where(own_same, seeded[:-1], -np.inf)
        head_run = 0 if state is not None else 1
        is_head = (run_id == head_run) & head
        state = (through[-1], bool(is_head[-1]), start)

        def back(x):
            missing = np.isinf(x)
            a = pa.array(np.where(missing, 0, x), mask=missing)
            return a.cast(vtype) if pa.types.is_floating(vtype) else a.cast(pa.int64()).cast(vtype)

        start_cols = [pc.if_else(pa.array(is_head), pa.repeat(s, n), pa.nulls(n, s.type)) for s in start]
        return [back(before), back(through)] + start_cols, state

    marked = _ranges(df, keys, order, False, extra, per_batch)

    # The first key of a range continues from earlier ranges: fold the maxima
    # that the earlier ranges' last rows carry (at most two edges per range).
    edges = marked.where(F.col(FIRST) | F.col(LAST)).select(*keys, *order, "_through", FIRST, LAST)
    w = (Window.partitionBy(*keys).orderBy(*_sort_columns([], order, False), F.col(LAST).asc())
         .rowsBetween(Window.unboundedPreceding, -1))
    earlier = F.max(F.when(F.col(LAST), F.col("_through"))).over(w)
    fix = edges.select(*keys, *[F.col(o).alias(s) for o, s in zip(order, starts)], FIRST, earlier.alias("_earlier"))
    fix = fix.where(F.col(FIRST) & F.col("_earlier").isNotNull()).select(
        *[F.col(c).alias(f"_at_{c}") for c in keys + starts], "_earlier")

    cond = [F.col(k).eqNullSafe(F.col(f"_at_{k}")) for k in keys] + [F.col(s) == F.col(f"_at_{s}") for s in starts]
    joined = marked.join(F.broadcast(fix), cond, "left")
    return joined.select(*df.columns, F.greatest(out, "_earlier").alias(out))
