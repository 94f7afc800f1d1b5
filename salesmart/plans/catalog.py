"""The four enriched tables: cafés, menu items, orders and order items.

Each is a chain of projections over its raw input with no shuffle: Catalyst collapses the steps
into one whole-stage-generated projection, and filters or column selections that callers add are
pushed into the scan. Extra input columns pass through; the result lists the documented columns
first, in order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from salesmart.functions.calendar import calendar_parts
from salesmart.functions.casts import cast_booleans, cast_doubles, parse_timestamp
from salesmart.functions.measures import gross_margin, line_total, margin_percentage
from salesmart.functions.ranges import parse_range
from salesmart.functions.rules import establishment_type, price_category
from salesmart.functions.text import trim_columns
from salesmart.schemas import CAFE_COLUMNS, CAFE_FLAGS, ITEM_COLUMNS, MENU_ITEM_COLUMNS, ORDER_COLUMNS

CAFES_TABLE_COLUMNS = CAFE_COLUMNS + ["min_seats", "max_seats", "avg_seats", "establishment_type"]
MENU_ITEMS_TABLE_COLUMNS = MENU_ITEM_COLUMNS + ["gross_margin", "margin_percentage", "price_category"]
ORDERS_TABLE_COLUMNS = ORDER_COLUMNS + ["order_date", "order_hour", "day_of_week", "month_name", "day_period"]
ORDER_ITEMS_TABLE_COLUMNS = ITEM_COLUMNS + ["total_price"]


def _ordered(df: DataFrame, first: list[str]) -> DataFrame:
    return df.select(*first, *[c for c in df.columns if c not in first])


def cafes_table(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Café catalogue: seat range normalised with bounds and midpoint, amenities as booleans,
    name and location trimmed, establishment type."""
    df = parse_range(raw, "seats", strict=strict)
    df = cast_booleans(df, CAFE_FLAGS, strict)
    df = trim_columns(df, ["name", "location"])
    df = df.withColumn("establishment_type", establishment_type(df["avg_seats"], df["has_wifi"], df["has_sockets"]))
    return _ordered(df, CAFES_TABLE_COLUMNS)


def menu_items_table(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Menu catalogue: name and category trimmed, price and cost as double, gross margin,
    margin percentage and price band."""
    df = trim_columns(raw, ["name", "category"])
    df = cast_doubles(df, ["price", "cost"], strict)
    df = df.withColumns(
        {
            "gross_margin": gross_margin(df["price"], df["cost"]),
            "margin_percentage": margin_percentage(df["price"], df["cost"]),
            "price_category": price_category(df["price"]),
        }
    )
    return _ordered(df, MENU_ITEMS_TABLE_COLUMNS)


def orders_table(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Orders: payment method trimmed, order time parsed, calendar parts and day period. A table that is a
    result of this function already, so that its time is a timestamp, is returned as it is."""
    if set(ORDERS_TABLE_COLUMNS) <= set(raw.columns) and isinstance(raw.schema["created_at"].dataType, TimestampType):
        return raw
    df = trim_columns(raw, ["payment_method"])
    df = parse_timestamp(df, "created_at", strict)
    df = calendar_parts(df, "created_at")
    return _ordered(df, ORDERS_TABLE_COLUMNS)


def order_items_table(raw: DataFrame) -> DataFrame:
    """Order items with their line total."""
    df = raw.withColumn("total_price", line_total(F.col("quantity"), F.col("unit_price")))
    return _ordered(df, ORDER_ITEMS_TABLE_COLUMNS)
