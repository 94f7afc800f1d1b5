"""Strict publication of the café catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.casts import to_boolean
from salesmart.functions.ranges import normalize_range, range_bounds
from salesmart.plans.catalog import cafes_table
from salesmart.schemas import CAFE_FLAGS
from salesmart.sinks.files import parquet_overwrite


class RefusedValues(ValueError):
    """The catalogue holds values that can't be read."""


def refused_cafe_values(cafes: DataFrame) -> DataFrame:
    """One row per present but unreadable amenity or seat range: _c0, id, column_name and value."""
    lower, upper = range_bounds(normalize_range(F.col("seats")))
    refused = {name: to_boolean(F.col(name)).isNull() for name in CAFE_FLAGS} | {"seats": lower.isNull() | upper.isNull()}
    values = [F.when(F.col(name).isNotNull() & bad, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"))) for name, bad in refused.items()]
    return cafes.select("_c0", "id", F.inline(F.array_compact(F.array(*values))))


def publish_cafes(cafes: DataFrame, path: str) -> None:
    """Replace the published café table, or raise ``RefusedValues`` and leave it as it was when any
    value is refused."""
    if not refused_cafe_values(cafes).isEmpty():
        raise RefusedValues("the café catalogue has unreadable values; refused_cafe_values lists them")
    parquet_overwrite(cafes_table(cafes, strict=True), path)
