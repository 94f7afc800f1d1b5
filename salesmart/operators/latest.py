"""Pick one version per key.

Each task first reduces its own rows to one per key, so a key holding a third of all rows is one row
per task before it is exchanged, and no task ever holds a whole group. With an integral order the rows
are ranked by it: they cross the shuffle once, sorted by key, with the order stored once a row, and
columns a caller doesn't use are pruned. Otherwise, and where rows per key are counted too, the choice is
a grouped aggregate (``max_by``/``min_by``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _pick(df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str] | None, count_col: str | None, latest: bool) -> DataFrame:
    columns = list(columns) if columns is not None else [c for c in df.columns]
    chooser = F.max_by if latest else F.min_by
    ordered = df.withColumn("_order", order)
    count = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    integral = isinstance(ordered.schema["_order"].dataType, T.IntegralType)
    if integral and not count_col:
        best = Window.partitionBy(*keys).orderBy(F.desc("_order") if latest else F.asc_nulls_last("_order"))
        return ordered.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").select(*columns)
    if integral:
        # One chooser per column: columns a caller does not use are pruned from the aggregate,
        # and with fixed-width columns it runs as a hash aggregate. A unique order makes every
        # chooser pick the same row.
        picked = ordered.groupBy(*keys).agg(*[chooser(c, "_order").alias(c) for c in columns if c not in keys], *count)
        return picked.select(*columns, count_col)
    packed = F.struct(*[ordered[c] for c in columns])
    picked = ordered.groupBy(*keys).agg(chooser(packed, "_order").alias("_row"), *count)
    out = [F.col(f"_row.{c}").alias(c) for c in columns]
    if count_col:
        out.append(F.col(count_col))
    return picked.select(*out)


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    columns: Sequence[str] | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (later versions supersede earlier
    ones), restricted to ``columns`` (default: all), plus optionally the number of rows per key."""
    return _pick(df, keys, order, columns, count_col, latest=True)


def earliest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    columns: Sequence[str] | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (first arrival wins)."""
    return _pick(df, keys, order, columns, count_col, latest=False)


def duplicate_keys(df: DataFrame, key: str, columns: Sequence[str], copies_col: str = "copies", versions_col: str = "versions") -> DataFrame:
    """Keys stored more than once: the number of rows and of distinct rows among them (all
    ``columns`` compared, NULL equal to NULL). Two partial-aggregated group-bys, no window."""
    versions = df.groupBy(key, *[c for c in columns if c != key]).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(key).agg(F.sum("_n").alias(copies_col), F.count(F.lit(1)).alias(versions_col))
    return per_key.where(F.col(copies_col) >= 2).select(key, F.col(copies_col).cast("bigint"), F.col(versions_col).cast("bigint"))
