"""File sinks."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from salesmart.sinks.keyed import key_range, new_rows_by_key
from salesmart.workspace import materialise


#: Keys of a batch up to which they are looked up one by one.
FEW_KEYS = 1000


def land_json(df: DataFrame, path: str, mode: str = "append") -> None:
    """Land rows unchanged as JSON lines (append by default; ``mode="overwrite"`` replaces).

    Timestamps are written with microseconds and their zone offset, nulls are kept, and text is
    escaped by the JSON writer, so reading the folder back with the same schema gives the rows
    back exactly."""
    (
        df.write.mode(mode)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the folder's contents with ``df`` as Parquet (optionally partitioned)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a catalogue as UTF-8 CSV with a header, quoting fields that need it and keeping
    outer spaces; NULL becomes an empty field."""
    if single_file:
        df = df.coalesce(1)
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def _stored_keys(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path).select(key)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


@contextmanager
def lists_reach_the_scan(spark: SparkSession) -> Iterator[None]:
    """Within it, filters on a list of up to FEW_KEYS values are checked against Parquet's Bloom filters."""
    setting = "spark.sql.parquet.pushdown.inFilterThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(FEW_KEYS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def among_keys(stored: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``stored`` without most rows whose ``column`` isn't among ``keys`` (one column): exact for up to FEW_KEYS
    different keys, otherwise by their range. The filter reaches the scan, so other row groups aren't read."""
    few = [row[0] for row in keys.distinct().limit(FEW_KEYS + 1).collect()]
    if len(few) <= FEW_KEYS:
        return stored.where(F.col(column).isin(few))
    return stored.where(F.col(column).between(*key_range(keys, keys.columns[0])))


def parquet_keyed_append(
    df: DataFrame, path: str, key: str, order: Column | None = None, keep: str = "last", drop: tuple[str, ...] = (), find_by: tuple[str, ...] = ()
) -> int:
    """Append to a Parquet table only rows whose ``key`` it lacks, each key once; returns the
    number of rows added. The rows are materialised before the write, so a retried task or a
    second run cannot add a key twice (one writer at a time). Columns in ``drop`` only serve to order
    the rows and aren't stored. A missing table is created, if need be without rows.

    Files carry a Bloom filter of their keys, and of the columns in ``find_by``. A batch with at most FEW_KEYS keys looks for exactly these,
    so it reads only the row groups that may hold one of them, however far its keys lie apart. For a
    larger batch the range of its keys limits what is read."""
    spark = df.sparkSession
    # Cached only to avoid computing the batch twice (keys, then rows); a lost block is
    # recomputed from the same input. The rows to append are checkpointed, so they are fixed.
    batch = df.where(F.col(key).isNotNull()).persist()
    stored = _stored_keys(spark, path, key)
    with lists_reach_the_scan(spark):
        if stored is not None:
            stored = among_keys(stored, key, batch.select(key))
        new = materialise(new_rows_by_key(batch, stored, key, order, keep).drop(*drop))
    batch.unpersist()
    added = new.count()
    if added or stored is None:
        filters = {f"parquet.bloom.filter.enabled#{column}": "true" for column in (key, *find_by)}
        new.write.mode("append").options(**filters).parquet(path)
    return added
