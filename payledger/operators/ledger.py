"""The ledger's fact and dimension tables, derived from cleaned payment rows.

Table names follow the portal ledger; keys are this library's design:

* ``banks``: one row per ``ifsc_code`` with its ``bank_code``;
* ``wage_lists``: one row per ``wage_list_no`` with ``fto_no`` and ``block_name``;
* ``accounts``: one row per (``jcn``, ``acc_no``, ``ifsc_code``) with the holder name;
* ``transactions``: every row, keyed by ``transact_ref_no`` but not unique.

A dimension keeps the first row per key by (fetched_at, page_id, row_idx);
loading never changes an existing dimension row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLS = ("fetched_at", "page_id", "row_idx")


@dataclass(frozen=True)
class TableSpec:
    name: str
    keys: tuple[str, ...]
    values: tuple[str, ...]
    unique: bool = True


MAIN_TABLES = (
    TableSpec("banks", ("ifsc_code",), ("bank_code",)),
    TableSpec("wage_lists", ("wage_list_no",), ("fto_no", "block_name")),
    TableSpec("accounts", ("jcn", "acc_no", "ifsc_code"), ("prmry_acc_holder_name",)),
    TableSpec("transactions", ("transact_ref_no",), (
        "fto_no", "page_id", "row_idx", "block_name", "jcn", "transact_date", "app_name",
        "wage_list_no", "acc_no", "ifsc_code", "credit_amt_due", "credit_amt_actual",
        "status", "processed_date", "utr_no", "rejection_reason", "server",
        "scrape_date", "scrape_time"), unique=False),
)
ALT_TABLES = (
    TableSpec("banks_alt", ("ifsc_code",), ("bank_code",)),
    TableSpec("wage_lists_alt", ("wage_list_no",), ("fto_no", "block_name")),
    TableSpec("transactions_alt", ("transact_ref_no",), MAIN_TABLES[3].values + (
        "bank_code", "prmry_acc_holder_name"), unique=False),
)


def first_per_key(rows: DataFrame, keys, values, order=ORDER_COLS, drop_null_keys: bool = False) -> DataFrame:
    """One row per key: the values of its first row by ``order``, plus first_seen.

    ``min_by`` aggregates partially before the shuffle, so a key that holds
    a large share of the rows is reduced on the map side.
    """
    src = rows
    if drop_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    picked = F.min_by(F.struct(*values, F.col(order[0]).alias("first_seen")), F.struct(*order)).alias("v")
    return src.groupBy(*keys).agg(picked).select(*keys, "v.*")


def dimension(rows: DataFrame, spec: TableSpec, drop_null_keys: bool = False) -> DataFrame:
    if not spec.unique:
        return rows.select(*spec.keys, *spec.values)
    return first_per_key(rows, spec.keys, spec.values, drop_null_keys=drop_null_keys)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys, values, order=ORDER_COLS,
                     drop_null_keys: bool = True) -> DataFrame:
    """Existing rows unchanged, plus the first batch row of each key not yet present.

    Loading the same batch again adds nothing. Keys compare with SQL
    equality, so NULL keys are left out by default.
    """
    fresh = first_per_key(batch, keys, values, order, drop_null_keys=drop_null_keys)
    new = fresh.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def split_ledger(rows: DataFrame, specs=MAIN_TABLES) -> DataFrame:
    """Every output table's rows as (table, key, value) text, NULL parts as ''.

    Dimensions hold the first row per key; transactions keep every row,
    valued by their position (page_id|row_idx).
    """
    def joined(cols):
        return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])

    parts = []
    for spec in specs:
        if spec.unique:
            table = first_per_key(rows, spec.keys, spec.values)
            value_cols = spec.values
        else:
            table = rows
            value_cols = ("page_id", "row_idx")
        parts.append(table.select(F.lit(spec.name).alias("table"),
                                  joined(spec.keys).alias("key"),
                                  joined(value_cols).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
