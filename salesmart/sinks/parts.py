"""Parquet tables split into parts by a hash of their key, so that a merge rewrites only the parts it touches.

Each part is a partition folder named after its number and the number of parts (``key_part=17-of-64``),
so the table itself says how it is split. Replacing folders isn't atomic. The new rows of the touched
parts are therefore first written whole beside the table, in ``<table>.merge``. If a merge stops
halfway, the next one, or ``finish_merge``, replaces the same parts again from there.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.merge import upsert_by_key
from salesmart.sinks.files import parquet_overwrite
from salesmart.workspace import materialise

PART = "key_part"
#: Parts of a new table. Choose about one per GB, so that a part is a few files.
PARTS = 64


def _with_part(df: DataFrame, key: str, parts: int) -> DataFrame:
    return df.withColumn(PART, F.format_string(f"%d-of-{parts}", F.pmod(F.xxhash64(key), F.lit(parts))))


def write_in_parts(df: DataFrame, path: str, key: str, parts: int = PARTS) -> None:
    """Replace the table at ``path`` by ``df``, split into ``parts`` by ``key``."""
    parquet_overwrite(_with_part(df, key, parts).hint("rebalance", PART), path, [PART])


def _replace_parts(rows: DataFrame, path: str) -> None:
    """Replace the parts that ``rows`` belong to and no others."""
    rows.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path)


def _mark(spark: SparkSession, path: str, waiting: bool) -> None:
    spark.range(1).select(F.lit(waiting).alias("waiting")).write.mode("overwrite").parquet(f"{path}.merge/state")


def finish_merge(spark: SparkSession, path: str) -> bool:
    """Complete a merge into ``path`` that stopped while it replaced parts; whether there was one."""
    try:
        waiting = spark.read.parquet(f"{path}.merge/state").first()
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    if not (waiting and waiting[0]):
        return False
    _replace_parts(spark.read.parquet(f"{path}.merge/rows"), path)
    _mark(spark, path, False)
    return True


def merge_into_parts(path: str, source: DataFrame, key: str, columns: Sequence[str]) -> int:
    """Upsert ``source`` (one row per key) into the table at ``path``: known keys take the source's row, new
    keys are added, all other rows stay. Returns the number of parts rewritten.

    A table not yet in parts is rewritten in parts once. One merge may run at a time."""
    spark, path = source.sparkSession, path.rstrip("/")
    finish_merge(spark, path)
    target, source = spark.read.parquet(path), materialise(source.where(F.col(key).isNotNull()).select(*columns))
    if PART not in target.columns:
        write_in_parts(materialise(upsert_by_key(target, source, key, columns, origin_col=None)), path, key)
        return PARTS
    known = target.select(PART).first()
    source = _with_part(source, key, int(known[0].rpartition("-")[2]) if known else PARTS)
    touched = [row[0] for row in source.select(PART).distinct().collect()]  # at most one name per part
    if touched:
        merged = upsert_by_key(target.where(F.col(PART).isin(touched)), source, key, [*columns, PART], origin_col=None)
        merged.write.mode("overwrite").parquet(f"{path}.merge/rows")
        _mark(spark, path, True)
        finish_merge(spark, path)
    return len(touched)
