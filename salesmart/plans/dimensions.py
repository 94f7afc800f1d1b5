"""Current versions: the catalogues and order facts arrive with relistings and replays; these
plans keep one row per id, the latest version winning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.latest import latest_by_key
from salesmart.plans.catalog import (
    CAFES_TABLE_COLUMNS,
    MENU_ITEMS_TABLE_COLUMNS,
    cafes_table,
    menu_items_table,
)
from salesmart.schemas import ITEM_COLUMNS, ORDER_COLUMNS
from salesmart.sources.files import STORED_ORDER


def current_cafes(raw_cafes: DataFrame) -> DataFrame:
    """Latest listing per café id (greatest ``_c0`` as an integer), enriched as ``cafes_table``."""
    enriched = cafes_table(raw_cafes)
    return latest_by_key(enriched, ["id"], F.col("_c0").cast("decimal(38,0)"), CAFES_TABLE_COLUMNS)


def current_menu_items(raw_menu_items: DataFrame, order_col: str = STORED_ORDER) -> DataFrame:
    """Last stored listing per menu item id, enriched as ``menu_items_table``."""
    enriched = menu_items_table(raw_menu_items)
    return latest_by_key(enriched, ["id"], F.col(order_col), MENU_ITEMS_TABLE_COLUMNS)


def current_orders(raw_orders: DataFrame, order_col: str = STORED_ORDER, copies_col: str | None = "copies") -> DataFrame:
    """Last stored row per order id, raw columns, plus how many rows carried that id."""
    return latest_by_key(raw_orders, ["id"], F.col(order_col), ORDER_COLUMNS, copies_col)


def current_order_lines(raw_lines: DataFrame, order_col: str = STORED_ORDER, copies_col: str | None = "copies") -> DataFrame:
    """Last stored row per order line id, raw columns, plus how many rows carried that id."""
    return latest_by_key(raw_lines, ["id"], F.col(order_col), ITEM_COLUMNS, copies_col)
