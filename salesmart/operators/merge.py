"""Upsert by key without a table format that supports MERGE: an anti-join plus a union."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_by_key(
    target: DataFrame,
    source: DataFrame,
    key: str,
    columns: Sequence[str],
    origin_col: str | None = "origin",
    target_origin: str = "batch",
    source_origin: str = "api",
) -> DataFrame:
    """Target rows whose key the source lacks, plus every source row (one per key expected).

    A source key already in the target replaces that row, a new key is inserted, other target
    rows stay. Re-running with the same source yields the same table. One shuffle on ``key`` for
    the anti-join; AQE turns it into a broadcast when the source is small at run time.
    """
    kept = target.join(source.select(key).where(F.col(key).isNotNull()), on=key, how="left_anti")
    cols = list(columns)
    kept = kept.select(*cols)
    new = source.select(*cols)
    if origin_col:
        kept = kept.withColumn(origin_col, F.lit(target_origin))
        new = new.withColumn(origin_col, F.lit(source_origin))
    return kept.unionByName(new)
