"""A daily sales mart per menu item, kept current from landed API responses.

The mart's folder holds everything it needs: ``orders`` and ``items`` have each order and item once,
from its earliest response, ``lines`` has the items of dated orders in a folder per refresh, sorted by order date,
``mart`` the totals in a folder per order date, and ``checkpoint`` the responses already read. A refresh adds the
new lines and rebuilds only the dates they fall on; the files of other dates stay as they are.

Everything stored carries the number of the refresh that added it. One that stops halfway is repeated
with the same number, finds what it had already stored, and replaces the same dates again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import exact_money_total, line_total
from salesmart.plans.catalog import orders_table
from salesmart.sinks.files import among_keys, lists_reach_the_scan, parquet_keyed_append
from salesmart.sources.envelopes import envelope_items, envelope_orders
from salesmart.streaming.responses import read_response_stream, run_until_drained

MART = "menu_item_id bigint, lines bigint, quantity bigint, revenue double, refreshed_by bigint, order_date string"


def _replace_dates(totals: DataFrame, path: str) -> None:
    """Replace the dates in ``totals`` and no others. A date is one small file, so all cores write, however few the rows."""
    spread = totals.repartition(totals.sparkSession.sparkContext.defaultParallelism, "order_date")
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(path)


def _new_lines(spark: SparkSession, mart_dir: str, refresh: int) -> DataFrame:
    """Items of dated orders of which the item or the order was added by ``refresh``.

    New items look their orders up, and new orders the items that came before them, by a list or range of
    order ids, so a small refresh reads little of what is stored."""
    orders, items = spark.read.parquet(f"{mart_dir}/orders"), spark.read.parquet(f"{mart_dir}/items")
    is_new = F.col("added_by") == refresh
    new_items, new_orders = items.where(is_new), orders.where(is_new)
    pairs = [
        (new_items, among_keys(orders, "id", new_items.select("order_id"))),
        (among_keys(items.where(~is_new), "order_id", new_orders.select("id")), new_orders),
    ]
    joined = [
        some_items.drop("id", "added_by").join(some_orders.where("order_date IS NOT NULL").select(F.col("id").alias("order_id"), "order_date"), "order_id")
        for some_items, some_orders in pairs
    ]
    return joined[0].unionByName(joined[1]).drop("order_id")


def _refresh(mart_dir: str):
    def refresh(batch: DataFrame, number: int) -> None:
        spark, added_by = batch.sparkSession, F.lit(number).cast("bigint").alias("added_by")
        batch = batch.persist()
        orders = orders_table(envelope_orders(batch)).select("id", "order_date", "response_id", added_by)
        parquet_keyed_append(orders, f"{mart_dir}/orders", "id", F.col("response_id"), keep="first", drop=("response_id",))
        price = line_total(F.col("quantity"), F.col("unit_price")).alias("total_price")
        items = envelope_items(batch).select("id", "order_id", "menu_item_id", "quantity", price, "response_id", "item_index", added_by)
        first = F.struct("response_id", "item_index")
        parquet_keyed_append(items, f"{mart_dir}/items", "id", first, keep="first", drop=("response_id", "item_index"), find_by=("order_id",))
        batch.unpersist()
        with lists_reach_the_scan(spark):
            added = f"{mart_dir}/lines/added_by={number}"
            _new_lines(spark, mart_dir, number).sort("order_date").write.mode("overwrite").parquet(added)
            dates = [row[0] for row in spark.read.parquet(added).select("order_date").distinct().collect()]
            if dates:
                lines = spark.read.parquet(f"{mart_dir}/lines").where(F.col("order_date").isin(dates))
                totals = lines.groupBy("order_date", "menu_item_id").agg(
                    F.count("*").alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
                    exact_money_total(F.col("total_price")).alias("revenue"), F.lit(number).cast("bigint").alias("refreshed_by"))
                _replace_dates(totals, f"{mart_dir}/mart")

    return refresh


def refresh_sales_mart(spark: SparkSession, landing_dir: str, mart_dir: str) -> None:
    """Bring the mart under ``mart_dir`` up to date with the responses landed since the last refresh.

    Orders and items without an id, items without an order and orders without a readable time don't count; an
    item counts as soon as its order arrives, and its old date is then rebuilt. Responses fetched again
    change nothing. One refresh may run at a time. While dates are replaced, readers may miss them."""
    spark.createDataFrame([], MART).write.mode("ignore").partitionBy("order_date").parquet(f"{mart_dir}/mart")
    run_until_drained(
        lambda: read_response_stream(spark, landing_dir).writeStream.foreachBatch(_refresh(mart_dir))
        .option("checkpointLocation", f"{mart_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def sales_mart(spark: SparkSession, mart_dir: str) -> DataFrame:
    """The mart: order_date, menu_item_id, lines, quantity, revenue (null where no line has a price) and
    refreshed_by, the number of the refresh that last rebuilt the date. Later refreshes have higher numbers."""
    mart = spark.read.schema(MART).parquet(f"{mart_dir}/mart")
    return mart.select("order_date", "menu_item_id", "lines", "quantity", "revenue", "refreshed_by")
