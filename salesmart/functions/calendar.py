"""Calendar parts of an order time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.rules import day_period


def calendar_columns(ts: Column) -> dict[str, Column]:
    """``order_date`` (yyyy-MM-dd text), ``order_hour`` (0-23), ``day_of_week`` and
    ``month_name`` (full English names), all NULL for a NULL time."""
    return {
        "order_date": F.date_format(ts, "yyyy-MM-dd"),
        "order_hour": F.hour(ts),
        "day_of_week": F.date_format(ts, "EEEE"),
        "month_name": F.date_format(ts, "MMMM"),
    }


def calendar_parts(df: DataFrame, column: str = "created_at", with_period: bool = True) -> DataFrame:
    """Append the calendar columns of ``column`` and, optionally, its ``day_period``."""
    df = df.withColumns(calendar_columns(df[column]))
    if with_period:
        df = df.withColumn("day_period", day_period(df["order_hour"]))
    return df
