"""Location of the landed tables: one Parquet dataset per table under a root folder."""

import os

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.files import read_in_stored_order


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str, stored_order: bool = False) -> DataFrame:
    """Read a landed table; with ``stored_order`` also its stored row order."""
    path = table_path(tables_dir, name)
    if stored_order:
        return read_in_stored_order(spark, path)
    return spark.read.parquet(path)
