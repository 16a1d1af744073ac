"""Row validators: each adds a ``reason`` column naming the first failed rule.

Rules run in order and the first failure names the reason; NULL means the
row is kept. Nothing is dropped here, so kept plus rejected always equals
the input and rejects can be reported with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.functions.parse import dmy_date_error

# A transaction reference: ten digits, NRG, seventeen digits, anywhere in the
# value; Unicode digits count as digits.
REFERENCE_PATTERN = r"(?U)\d{10}NRG\d{17}"


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is true, else NULL."""
    expr = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def wage_rules() -> list[tuple[str, Column]]:
    return [
        ("null_block_name", F.col("block_name").isNull()),
        ("bad_date", dmy_date_error("transact_date") | dmy_date_error("processed_date")),
    ]


def branch_rules() -> list[tuple[str, Column]]:
    ref = F.col("transact_ref_no")
    return [
        ("null_block_name", F.col("block_name").isNull()),
        ("total_row", F.col("ifsc_code").eqNullSafe("Total")),
        ("no_wage_list", F.col("wage_list_no").isNull() | (F.col("wage_list_no") == "")),
        ("bad_reference", ref.isNull() | ~ref.rlike(REFERENCE_PATTERN)),
        ("bad_date", dmy_date_error("transact_date") | dmy_date_error("processed_date")),
    ]


def material_rules() -> list[tuple[str, Column]]:
    return [
        ("no_block_name", F.col("block_name").isNull() | (F.col("block_name") == "")),
        ("null_ifsc", F.col("ifsc_code").isNull()),
        ("total_row", F.col("ifsc_code").eqNullSafe("Total")),
    ]


def fto_index_rules() -> list[tuple[str, Column]]:
    return [
        ("null_fto_no", F.col("fto_no").isNull()),
        ("empty_fto_no", F.col("fto_no") == ""),
        ("null_url", F.col("url").isNull()),
        ("pattern_miss", ~F.col("ok")),
    ]


def with_reason(df: DataFrame, rules: list[tuple[str, Column]], name: str = "reason") -> DataFrame:
    return df.withColumn(name, first_failure(rules))


def validate_wage(df: DataFrame) -> DataFrame:
    return with_reason(df, wage_rules())


def validate_branch(df: DataFrame) -> DataFrame:
    return with_reason(df, branch_rules())


def validate_material(df: DataFrame) -> DataFrame:
    return with_reason(df, material_rules())


def validate_fto_index(df: DataFrame) -> DataFrame:
    return with_reason(df, fto_index_rules())
