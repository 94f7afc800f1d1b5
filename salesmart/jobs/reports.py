"""Publish many sales reports in one job.

Each report alone re-derives the current orders and lines from the raw facts (a full shuffle of
each). Run together, the current facts are computed once, hash-partitioned on the order id (lines
on ``order_id``, orders on ``id``, the same number of partitions) and cached in memory and on
local disk. The cache keeps that partitioning, so every order/line join and every per-order
aggregate in the reports reads co-located partitions with no further exchange. A lost executor
loses only cached blocks, which Spark recomputes from the raw facts.
"""

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.landed import Landed
from salesmart.plans import integrity, sales
from salesmart.plans.catalog import orders_table
from salesmart.sinks.files import parquet_overwrite

# Report name -> function of (orders, lines, menu, cafes).
REPORTS: dict[str, Callable[[DataFrame, DataFrame, DataFrame, DataFrame], DataFrame]] = {
    "revenue_by_day_period_payment": lambda o, l, m, c: sales.revenue_by_day_period_payment(o),
    "hourly_order_counts": lambda o, l, m, c: sales.hourly_order_counts(o),
    "weekday_hour_matrix": lambda o, l, m, c: sales.weekday_hour_matrix(o),
    "peak_hour_per_cafe": lambda o, l, m, c: sales.peak_hour_per_cafe(o),
    "basket_stats_per_cafe": lambda o, l, m, c: sales.basket_stats_per_cafe(o, l),
    "top_items_per_cafe": lambda o, l, m, c: sales.top_items_per_cafe(o, l),
    "top_cafes_by_revenue": lambda o, l, m, c: sales.top_cafes_by_revenue(o, c),
    "cumulative_daily_revenue": lambda o, l, m, c: sales.cumulative_daily_revenue(o),
    "rolling_7day_revenue": lambda o, l, m, c: sales.rolling_7day_revenue(o),
    "daily_revenue_anomalies": lambda o, l, m, c: sales.daily_revenue_anomalies(o),
    "orders_per_seat": lambda o, l, m, c: sales.orders_per_seat(o, c),
    "cafe_activity_span": lambda o, l, m, c: sales.cafe_activity_span(o),
    "enriched_order_lines": lambda o, l, m, c: sales.enriched_order_lines(o, l, m, c),
    "daily_cafe_revenue": lambda o, l, m, c: sales.daily_cafe_revenue(o, l),
    "monthly_cafe_revenue": lambda o, l, m, c: sales.monthly_cafe_revenue(o),
    "revenue_by_establishment_type": lambda o, l, m, c: sales.revenue_by_establishment_type(o, c),
    "menu_item_sales": lambda o, l, m, c: sales.menu_item_sales(l, m),
    "category_sales": lambda o, l, m, c: sales.category_sales(l, m),
    "item_gross_profit": lambda o, l, m, c: sales.item_gross_profit(l, m),
    "price_band_sales": lambda o, l, m, c: sales.price_band_sales(l, m),
    "dietary_sales_share": lambda o, l, m, c: sales.dietary_sales_share(o, l, m),
    "payment_mix_per_cafe": lambda o, l, m, c: sales.payment_mix_per_cafe(o),
    "price_deviation_lines": lambda o, l, m, c: sales.price_deviation_lines(l, m),
    "cross_cafe_item_lines": lambda o, l, m, c: sales.cross_cafe_item_lines(o, l, m),
    "approx_order_value_quantiles": lambda o, l, m, c: sales.approx_order_value_quantiles(o),
    "approx_distinct_items_per_cafe": lambda o, l, m, c: sales.approx_distinct_items_per_cafe(o, l),
    "order_total_mismatch": lambda o, l, m, c: integrity.order_total_mismatch(o, l),
}


def shared_current_facts(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Current orders (partitioned by ``id``, typed and enriched once for all reports) and lines (by
    ``order_id``), cached, plus the current menu and café dimensions (small, left to the planner). Call
    ``unpersist`` on the first two when done."""
    t = Landed(spark, tables_dir)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = orders_table(t.current_orders().repartition(n, "id")).persist(StorageLevel.MEMORY_AND_DISK)
    lines = t.current_lines().repartition(n, "order_id").persist(StorageLevel.MEMORY_AND_DISK)
    # Fill both caches now, so every report plans against materialised, partitioned data.
    orders.count()
    lines.count()
    return orders, lines, t.current_menu(), t.current_cafes()


def publish_reports(spark: SparkSession, tables_dir: str, out_dir: str, names: Iterable[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Write each named report (default: all of ``REPORTS``) to ``<out_dir>/<name>`` as Parquet,
    replacing earlier output; returns report name and rows written."""
    wanted = list(names) if names is not None else list(REPORTS)
    unknown = [n for n in wanted if n not in REPORTS]
    if unknown:
        raise ValueError(f"unknown reports: {unknown}")
    orders, lines, menu, cafes = shared_current_facts(spark, tables_dir, partitions)
    outcomes = []
    try:
        for name in wanted:
            target = f"{out_dir.rstrip('/')}/{name}"
            parquet_overwrite(REPORTS[name](orders, lines, menu, cafes), target)
            outcomes.append((name, spark.read.parquet(target).count()))
    finally:
        orders.unpersist()
        lines.unpersist()
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(outcomes, schema)
