"""Data-quality operators: typing failures, quarantine routing and column profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def typing_failures(df: DataFrame, table_name: str, checks: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """Per checked column of one table, in one pass over it: row_count, null_count (input NULLs),
    failed_count (present inputs whose typed value is NULL) and one failing example.

    ``checks`` holds (column_name, raw value, typed value)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (_, raw, typed) in enumerate(checks):
        failed = raw.isNotNull() & typed.isNull()
        aggs += [
            F.count(F.when(raw.isNull(), 1)).alias(f"_n{i}"),
            F.count(F.when(failed, 1)).alias(f"_f{i}"),
            F.min(F.when(failed, raw.cast("string"))).alias(f"_e{i}"),
        ]
    summary = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"_n{i}").alias("null_count"),
                F.col(f"_f{i}").alias("failed_count"),
                F.col(f"_e{i}").alias("example_value"),
            )
            for i, (name, _, _) in enumerate(checks)
        ]
    )
    return summary.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(per_column)).select(
        "table_name",
        "column_name",
        F.col("row_count").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.col("failed_count").cast("bigint"),
        "example_value",
    )


def first_failure(rules: Sequence[tuple[Column, str]]) -> Column:
    """The label of the first failing rule, or NULL when every rule passes.
    ``rules`` holds (condition that marks a failure, reason)."""
    expr = None
    for failed, reason in rules:
        expr = F.when(failed, reason) if expr is None else expr.when(failed, reason)
    return expr


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, 1-based position, non_null_count (non-empty values) and
    data_type (Spark's name of the column type). One aggregate pass over the data."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.when(F.col(f"`{f.name}`").cast("string") != "", 1)).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.col(f"_c{i}").cast("bigint").alias("non_null_count"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))
