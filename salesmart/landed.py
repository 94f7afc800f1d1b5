"""The landed tables of one folder and the current views derived from them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import dimensions
from salesmart.sources.tables import load_table


class Landed:
    """Raw tables under ``tables_dir`` (``cafes``, ``menu_items``, ``cafe_orders``,
    ``cafe_order_lines``, ``api_responses``) and their current versions.

    Everything is lazy: the properties only build plans."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, name: str, stored_order: bool = False) -> DataFrame:
        return load_table(self.spark, self.tables_dir, name, stored_order)

    @cached_property
    def cafes(self) -> DataFrame:
        return self.raw("cafes")

    @cached_property
    def menu_items(self) -> DataFrame:
        return self.raw("menu_items")

    @cached_property
    def cafe_orders(self) -> DataFrame:
        return self.raw("cafe_orders")

    @cached_property
    def cafe_order_lines(self) -> DataFrame:
        return self.raw("cafe_order_lines")

    @cached_property
    def api_responses(self) -> DataFrame:
        return self.raw("api_responses")

    def current_orders(self, copies: bool = False) -> DataFrame:
        return dimensions.current_orders(self.raw("cafe_orders", True), copies_col="copies" if copies else None)

    def current_lines(self, copies: bool = False) -> DataFrame:
        return dimensions.current_order_lines(self.raw("cafe_order_lines", True), copies_col="copies" if copies else None)

    def current_menu(self) -> DataFrame:
        return dimensions.current_menu_items(self.raw("menu_items", True))

    def current_cafes(self) -> DataFrame:
        return dimensions.current_cafes(self.cafes)
