"""Sales reports over the current orders, order lines and catalogues.

Inputs are the outputs of ``plans.dimensions``: ``orders`` = current orders (raw columns),
``lines`` = current order lines, ``menu`` = current menu items (enriched), ``cafes`` = current
cafés (enriched). Every report aggregates before it joins where the result allows it, so joins
see one row per key on the fact side; dimension joins are left to adaptive execution, which
broadcasts a side only when its measured size is under the broadcast threshold and otherwise
runs a sort-merge join with skew splitting.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.casts import to_boolean
from salesmart.functions.measures import EXACT_MONEY, exact_money_total, exact_sum, line_total
from salesmart.functions.rules import day_period
from salesmart.plans.catalog import orders_table
from salesmart.plans.keys import integer_id


def _lines_with_totals(lines: DataFrame) -> DataFrame:
    return lines.withColumn("total_price", line_total(F.col("quantity"), F.col("unit_price")))


def _menu_by_int(menu: DataFrame, *cols: str) -> DataFrame:
    return menu.select(integer_id(F.col("id")).alias("_menu_key"), *cols).where(F.col("_menu_key").isNotNull())


def _cafes_by_int(cafes: DataFrame, *cols: str) -> DataFrame:
    return cafes.select(integer_id(F.col("id")).alias("_cafe_key"), *cols).where(F.col("_cafe_key").isNotNull())


def revenue_by_day_period_payment(orders: DataFrame) -> DataFrame:
    """Order count and exact revenue per (day period, trimmed payment method)."""
    enriched = orders_table(orders)
    return enriched.groupBy("day_period", "payment_method").agg(
        F.count(F.lit(1)).alias("orders"), exact_money_total(F.col("total_amount")).alias("revenue")
    )


def hourly_order_counts(orders: DataFrame) -> DataFrame:
    """Orders and revenue per (order_date, order_hour); unparsed times left out."""
    enriched = orders_table(orders).where(F.col("created_at").isNotNull())
    return enriched.groupBy("order_date", "order_hour").agg(
        F.count(F.lit(1)).alias("orders"), exact_money_total(F.col("total_amount")).alias("revenue")
    )


def weekday_hour_matrix(orders: DataFrame) -> DataFrame:
    """Order counts per (weekday, hour) and their share of all counted orders. The share's window
    runs over at most 7 x 24 aggregated rows."""
    enriched = orders_table(orders).where(F.col("created_at").isNotNull())
    counts = enriched.groupBy("day_of_week", "order_hour").agg(F.count(F.lit(1)).alias("orders"))
    return counts.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy()))


def peak_hour_per_cafe(orders: DataFrame) -> DataFrame:
    """Busiest hour of day per café (earliest on a tie), its count, the café's count and the hour's
    day period."""
    enriched = orders_table(orders).where(F.col("created_at").isNotNull() & F.col("establishment_id").isNotNull())
    per_hour = enriched.groupBy("establishment_id", "order_hour").agg(F.count(F.lit(1)).alias("n"))
    best = per_hour.groupBy("establishment_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("order_hour")).alias("neg_hour"))).alias("best"),
        F.sum("n").alias("orders"),
    )
    return best.select(
        "establishment_id",
        (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("best.n").cast("bigint").alias("peak_orders"),
        F.col("orders").cast("bigint").alias("orders"),
        day_period(-F.col("best.neg_hour")).alias("day_period"),
    )


def _line_summary(lines: DataFrame) -> DataFrame:
    """Per order id: line count and quantity sum (pre-aggregated before any join)."""
    return lines.groupBy(F.col("order_id").alias("_oid")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_qty")
    )


def basket_stats_per_cafe(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per café: orders, orders with lines, average lines and items per order with lines, and the
    mean order value over all orders."""
    o = orders.where(F.col("establishment_id").isNotNull()).select("id", "establishment_id", "total_amount")
    joined = o.join(_line_summary(lines), o["id"] == F.col("_oid"), "left")
    return joined.groupBy("establishment_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("_lines").alias("orders_with_lines"),
        F.try_divide(F.sum("_lines"), F.count("_lines")).alias("avg_lines"),
        F.try_divide(F.coalesce(F.sum("_qty"), F.lit(0)), F.count("_lines")).alias("avg_items"),
        F.avg("total_amount").alias("avg_order_value"),
    )


def _lines_with_cafe(orders: DataFrame, lines: DataFrame) -> DataFrame:
    o = orders.where(F.col("establishment_id").isNotNull()).select(F.col("id").alias("_oid"), "establishment_id")
    return lines.join(o, lines["order_id"] == o["_oid"], "inner").drop("_oid")


def top_items_per_cafe(orders: DataFrame, lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` menu items with the greatest quantity per café (ties by smaller item id)."""
    sold = _lines_with_cafe(orders, lines).where(F.col("quantity").isNotNull())
    per_item = sold.groupBy("establishment_id", "menu_item_id").agg(F.sum("quantity").alias("quantity_sum"))
    rank = F.row_number().over(Window.partitionBy("establishment_id").orderBy(F.desc("quantity_sum"), F.asc("menu_item_id")))
    ranked = per_item.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("establishment_id", F.col("rank").cast("int"), "menu_item_id", F.col("quantity_sum").cast("bigint"))


def top_cafes_by_revenue(orders: DataFrame, cafes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cafés with the greatest exact revenue, with current name and type. The top-k is
    taken per partition before a single merge of k rows per task."""
    o = orders.where(F.col("establishment_id").isNotNull() & F.col("total_amount").isNotNull())
    per_cafe = o.groupBy("establishment_id").agg(F.count(F.lit(1)).alias("orders"), exact_sum(F.col("total_amount")).alias("_exact"))
    top = per_cafe.orderBy(F.desc("_exact"), F.asc("establishment_id")).limit(k)
    named = top.join(_cafes_by_int(cafes, "name", "establishment_type"), top["establishment_id"] == F.col("_cafe_key"), "left")
    rank = F.row_number().over(Window.partitionBy().orderBy(F.desc("_exact"), F.asc("establishment_id")))
    return named.select(
        rank.cast("int").alias("rank"),
        "establishment_id",
        "name",
        "establishment_type",
        F.col("orders").cast("bigint"),
        F.round("_exact", 2).cast("double").alias("revenue"),
    )


def _daily_exact(orders: DataFrame) -> DataFrame:
    enriched = orders_table(orders).where(F.col("order_date").isNotNull() & F.col("establishment_id").isNotNull())
    return enriched.groupBy("establishment_id", "order_date").agg(
        F.coalesce(exact_sum(F.col("total_amount")), F.lit(0).cast(EXACT_MONEY)).alias("_day"),
        F.count(F.lit(1)).alias("_orders"),
    )


def cumulative_daily_revenue(orders: DataFrame) -> DataFrame:
    """Per café and day: the day's revenue and the running total since the café's first day. The
    window runs over one row per café day."""
    daily = _daily_exact(orders)
    running = F.sum("_day").over(
        Window.partitionBy("establishment_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "establishment_id",
        "order_date",
        F.round("_day", 2).cast("double").alias("day_revenue"),
        F.round(running, 2).cast("double").alias("running_revenue"),
    )


def rolling_7day_revenue(orders: DataFrame, days: int = 7) -> DataFrame:
    """Per café and active day: the day's revenue and the revenue and order count over the
    ``days`` calendar days ending that day (a range window over day numbers)."""
    daily = _daily_exact(orders).withColumn("_dn", F.unix_date(F.to_date("order_date")))
    w = Window.partitionBy("establishment_id").orderBy("_dn").rangeBetween(-(days - 1), 0)
    return daily.select(
        "establishment_id",
        "order_date",
        F.round("_day", 2).cast("double").alias("day_revenue"),
        F.round(F.sum("_day").over(w), 2).cast("double").alias("revenue_7d"),
        F.sum("_orders").over(w).cast("bigint").alias("orders_7d"),
    )


def daily_revenue_anomalies(orders: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Café days whose revenue lies more than ``threshold`` population standard deviations from
    the café's mean daily revenue."""
    daily = _daily_exact(orders).select("establishment_id", "order_date", F.col("_day").cast("double").alias("day_revenue"))
    stats = daily.groupBy("establishment_id").agg(
        F.avg("day_revenue").alias("mean_revenue"), F.stddev_pop("day_revenue").alias("std_revenue")
    )
    joined = daily.join(stats, "establishment_id")
    return joined.where(
        (F.col("std_revenue") > 0) & (F.abs(F.col("day_revenue") - F.col("mean_revenue")) > threshold * F.col("std_revenue"))
    ).select(
        "establishment_id",
        "order_date",
        "day_revenue",
        "mean_revenue",
        "std_revenue",
        ((F.col("day_revenue") - F.col("mean_revenue")) / F.col("std_revenue")).alias("z_score"),
    )


def orders_per_seat(orders: DataFrame, cafes: DataFrame) -> DataFrame:
    """Orders per average seat for each current café with avg_seats > 0 (cafés without orders
    included with 0)."""
    counts = orders.where(F.col("establishment_id").isNotNull()).groupBy("establishment_id").agg(F.count(F.lit(1)).alias("_n"))
    c = cafes.where(F.col("avg_seats") > 0).select("id", "establishment_type", "avg_seats", integer_id(F.col("id")).alias("_cafe_key"))
    joined = c.join(counts, c["_cafe_key"] == counts["establishment_id"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select("id", "establishment_type", "avg_seats", n.alias("orders"), (n / F.col("avg_seats")).alias("orders_per_seat"))


def cafe_activity_span(orders: DataFrame) -> DataFrame:
    """Per café: first and last order time, active days and order count."""
    enriched = orders_table(orders).where(F.col("created_at").isNotNull() & F.col("establishment_id").isNotNull())
    return enriched.groupBy("establishment_id").agg(
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.countDistinct("order_date").alias("active_days"),
        F.count(F.lit(1)).alias("orders"),
    )


def enriched_order_lines(orders: DataFrame, lines: DataFrame, menu: DataFrame, cafes: DataFrame) -> DataFrame:
    """Wide sales fact: each current line with its order, menu item and café attributes (NULL
    where a match is missing).

    Cafés are matched to the orders, which are fewer than the lines. The orders come last, so that the
    result stays partitioned by order and can be summed per order without another shuffle."""
    o = orders_table(orders).select(
        F.col("id").alias("_oid"), "created_at", "order_date", "day_period", "payment_method", "establishment_id"
    )
    m = _menu_by_int(menu, F.col("name").alias("item_name"), "category", "price_category")
    c = _cafes_by_int(cafes, "establishment_type")
    o = o.join(c, o["establishment_id"] == c["_cafe_key"], "left")
    fact = lines.join(m, lines["menu_item_id"] == m["_menu_key"], "left")
    fact = _lines_with_totals(fact.join(o, fact["order_id"] == o["_oid"], "left"))
    return fact.select(
        "id", "order_id", "menu_item_id", "quantity", "unit_price", "total_price", "created_at", "order_date",
        "day_period", "payment_method", "establishment_id", "item_name", "category", "price_category", "establishment_type",
    )


def daily_cafe_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, exact revenue and items sold per (café, order date); NULL café or date form their
    own groups. Lines are summed per order before they meet the orders."""
    enriched = orders_table(orders).select("id", "establishment_id", "order_date", "total_amount")
    joined = enriched.join(_line_summary(lines), enriched["id"] == F.col("_oid"), "left")
    return joined.groupBy("establishment_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_money_total(F.col("total_amount")).alias("revenue"),
        F.coalesce(F.sum("_qty"), F.lit(0)).cast("bigint").alias("items_sold"),
    )


def monthly_cafe_revenue(orders: DataFrame) -> DataFrame:
    """Orders, exact revenue and average order value per café and calendar month."""
    enriched = orders_table(orders).where(F.col("created_at").isNotNull() & F.col("establishment_id").isNotNull())
    enriched = enriched.withColumn("month", F.date_format("created_at", "yyyy-MM"))
    agg = enriched.groupBy("establishment_id", "month", "month_name").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum(F.col("total_amount")).alias("_exact"),
        F.count("total_amount").alias("_priced"),
    )
    return agg.select(
        "establishment_id",
        "month",
        "month_name",
        "orders",
        F.round("_exact", 2).cast("double").alias("revenue"),
        F.round(F.try_divide(F.col("_exact"), F.col("_priced").cast("decimal(20,0)")), 2).cast("double").alias("avg_order_value"),
    )


def revenue_by_establishment_type(orders: DataFrame, cafes: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Cafés with orders, order count and exact revenue per establishment type; orders of unknown
    or missing cafés under ``unknown``."""
    per_cafe = orders.groupBy("establishment_id").agg(
        F.count(F.lit(1)).alias("_n"), exact_sum(F.col("total_amount")).alias("_exact")
    )
    c = _cafes_by_int(cafes, "establishment_type")
    joined = per_cafe.join(c, per_cafe["establishment_id"] == c["_cafe_key"], "left")
    typed = joined.withColumn("establishment_type", F.coalesce(F.col("establishment_type"), F.lit(unknown)))
    return typed.groupBy("establishment_type").agg(
        F.countDistinct("_cafe_key").alias("cafes"),
        F.sum("_n").cast("bigint").alias("orders"),
        F.round(F.sum("_exact"), 2).cast("double").alias("revenue"),
    )


def menu_item_sales(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Per menu item sold: current name and category, lines, quantity and exact revenue."""
    fact = _lines_with_totals(lines)
    per_item = fact.groupBy("menu_item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity_sum"),
        exact_money_total(F.col("total_price")).alias("revenue"),
    )
    m = _menu_by_int(menu, "name", "category")
    joined = per_item.join(m, per_item["menu_item_id"] == m["_menu_key"], "left")
    return joined.select("menu_item_id", "name", "category", "lines", "quantity_sum", "revenue")


def _per_item_sales(lines: DataFrame) -> DataFrame:
    fact = _lines_with_totals(lines)
    return fact.groupBy("menu_item_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_qty"),
        exact_sum(F.col("total_price")).alias("_rev"),
    )


def category_sales(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct orders, quantity and exact revenue per category key (trimmed, lower-cased);
    unmatched items and NULL categories form the NULL key. Lines are first summed per
    (item, order), so the join meets one row per item and order."""
    per = _per_item_sales(lines)
    m = _menu_by_int(menu, F.lower(F.trim(F.col("category"))).alias("_cat"))
    joined = per.join(m, per["menu_item_id"] == m["_menu_key"], "left")
    return joined.groupBy(F.col("_cat").alias("category")).agg(
        F.countDistinct("order_id").alias("orders"),
        F.coalesce(F.sum("_qty"), F.lit(0)).cast("bigint").alias("quantity_sum"),
        F.round(F.sum("_rev"), 2).cast("double").alias("revenue"),
    )


def price_band_sales(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Lines, quantity and exact revenue per catalogue price band (NULL band for unknown items)."""
    fact = _lines_with_totals(lines)
    per_item = fact.groupBy("menu_item_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_qty"), exact_sum(F.col("total_price")).alias("_rev")
    )
    m = _menu_by_int(menu, "price_category")
    joined = per_item.join(m, per_item["menu_item_id"] == m["_menu_key"], "left")
    return joined.groupBy("price_category").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("_qty"), F.lit(0)).cast("bigint").alias("quantity_sum"),
        F.round(F.sum("_rev"), 2).cast("double").alias("revenue"),
    )


def item_gross_profit(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Per matched menu item: exact revenue, exact quantity x catalogue cost, and their
    difference, each rounded at the end."""
    fact = _lines_with_totals(lines)
    m = _menu_by_int(menu, F.col("cost").alias("_cost"))
    # Summed per item before the join, so an item that sells most of all lines is one row there.
    per_item = fact.groupBy("menu_item_id").agg(exact_sum(F.col("total_price")).alias("_rev"), F.sum("quantity").alias("_qty"))
    joined = per_item.join(m, per_item["menu_item_id"] == m["_menu_key"], "inner")
    cost_total = F.col("_qty").cast("decimal(18,0)") * F.col("_cost").cast("decimal(20,8)")
    return joined.withColumn("_cost_total", cost_total).select(
        "menu_item_id",
        F.round("_rev", 2).cast("double").alias("revenue"),
        F.round("_cost_total", 2).cast("double").alias("cost_total"),
        F.round(F.col("_rev") - F.col("_cost_total"), 2).cast("double").alias("gross_profit"),
    )


def dietary_sales_share(orders: DataFrame, lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Per café: quantity sold and the quantities and shares that are vegan and gluten-free."""
    sold = _lines_with_cafe(orders, lines.where(F.col("quantity") > 0))
    m = _menu_by_int(
        menu,
        F.coalesce(to_boolean(F.col("is_vegan")), F.lit(False)).alias("_vegan"),
        F.coalesce(to_boolean(F.col("is_gluten_free")), F.lit(False)).alias("_gf"),
    )
    joined = sold.join(m, sold["menu_item_id"] == m["_menu_key"], "left")
    agg = joined.groupBy("establishment_id").agg(
        F.sum("quantity").alias("quantity_sum"),
        F.sum(F.when(F.col("_vegan"), F.col("quantity")).otherwise(0)).alias("vegan_quantity"),
        F.sum(F.when(F.col("_gf"), F.col("quantity")).otherwise(0)).alias("gluten_free_quantity"),
    )
    return agg.select(
        "establishment_id",
        F.col("quantity_sum").cast("bigint"),
        F.col("vegan_quantity").cast("bigint"),
        F.col("gluten_free_quantity").cast("bigint"),
        (F.col("vegan_quantity") / F.col("quantity_sum")).alias("vegan_share"),
        (F.col("gluten_free_quantity") / F.col("quantity_sum")).alias("gluten_free_share"),
    )


def payment_mix_per_cafe(orders: DataFrame) -> DataFrame:
    """Per café and normalised payment method: order count and share of the café's orders. The
    share's window runs over the few aggregated rows of each café."""
    o = orders.where(F.col("establishment_id").isNotNull())
    method = F.lower(F.regexp_replace(F.col("payment_method"), r"^\s+|\s+$", ""))
    counts = o.groupBy("establishment_id", method.alias("payment_method")).agg(F.count(F.lit(1)).alias("orders"))
    return counts.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy("establishment_id")))


def price_deviation_lines(lines: DataFrame, menu: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Lines charged more than ``tolerance`` away from the current catalogue price."""
    m = _menu_by_int(menu, F.col("price").alias("catalogue_price"))
    joined = lines.join(m, lines["menu_item_id"] == m["_menu_key"], "inner")
    off = joined.where(
        F.col("unit_price").isNotNull()
        & F.col("catalogue_price").isNotNull()
        & (F.abs(F.col("unit_price") - F.col("catalogue_price")) > tolerance)
    )
    pct = F.round(F.try_divide(F.col("unit_price") - F.col("catalogue_price"), F.col("catalogue_price")) * 100, 2)
    return off.select("id", "menu_item_id", "unit_price", "catalogue_price", pct.alias("deviation_pct"))


def cross_cafe_item_lines(orders: DataFrame, lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Per (ordering café, owning café) with different ids: lines and quantity of items the
    catalogue assigns to another café."""
    sold = _lines_with_cafe(orders, lines)
    m = _menu_by_int(menu, integer_id(F.col("establishment_id"), strip=True).alias("owner_id")).where(F.col("owner_id").isNotNull())
    joined = sold.join(m, sold["menu_item_id"] == m["_menu_key"], "inner")
    return (
        joined.where(F.col("establishment_id") != F.col("owner_id"))
        .groupBy("establishment_id", "owner_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity_sum"))
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per café: order count and approximate 50th, 90th and 99th percentiles of order value
    (rank error at most n / accuracy), from a mergeable sketch aggregated map-side."""
    o = orders.where(F.col("establishment_id").isNotNull() & F.col("total_amount").isNotNull())
    agg = o.groupBy("establishment_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("establishment_id", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_items_per_cafe(orders: DataFrame, lines: DataFrame, method: str = "exact", lg_config_k: int = 14) -> DataFrame:
    """Per café: lines and the number of distinct menu items sold.

    ``method="exact"`` (default) groups (café, item) first and counts the groups: the first
    aggregate combines map-side and its output is bounded by cafés x catalogue, which at this
    cardinality is smaller than one register sketch per café per task, and small counts are exact.
    ``method="sketch"`` builds a mergeable HyperLogLog sketch per café instead (relative error
    about 1.04 / sqrt(2^lg_config_k)), for catalogues so large that the pairs would not fit."""
    sold = _lines_with_cafe(orders, lines)
    if method == "sketch":
        return sold.groupBy("establishment_id").agg(
            F.count(F.lit(1)).alias("lines"),
            F.hll_sketch_estimate(F.hll_sketch_agg("menu_item_id", lg_config_k)).cast("double").alias("approx_distinct_items"),
        )
    if method != "exact":
        raise ValueError("method must be 'exact' or 'sketch'")
    pairs = sold.groupBy("establishment_id", "menu_item_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("establishment_id").agg(
        F.sum("_n").cast("bigint").alias("lines"), F.count(F.lit(1)).cast("double").alias("approx_distinct_items")
    )


def sales_cube(enriched_lines: DataFrame, unknown: str = "Unknown", total: str = "All") -> DataFrame:
    """Lines, distinct orders, quantity and exact revenue by month, establishment type and menu category,
    with every subtotal up to the grand total (``total`` in each column summed over).

    An order has one month and one establishment type but can span categories. So distinct orders add
    up over the first two, and over categories once each order is counted in its first one only: all
    eight levels come from the small table of cells, not from copies of the facts. Orders are counted while
    their lines pass in order of category, so no task keeps a table of its orders."""
    category = F.lower(F.trim("category"))
    dimensions = {"month": F.substring("order_date", 1, 7), "establishment_type": F.col("establishment_type"), "category": category}
    lines = enriched_lines.withColumns({name: F.coalesce(value, F.lit(unknown)) for name, value in dimensions.items()})
    before = F.lag("category").over(Window.partitionBy("order_id").orderBy("category"))  # null on an order's first line only
    known = F.col("order_id").isNotNull()
    cells = lines.withColumn("before", before).groupBy(*dimensions).agg(
        F.count("*").alias("lines"), F.count_if(known & ~F.col("before").eqNullSafe(F.col("category"))).alias("orders"),
        F.count_if(known & F.col("before").isNull()).alias("firsts"), F.sum("quantity").alias("quantity"), exact_sum(F.col("total_price")).alias("exact")
    )
    summed = cells.cube(*dimensions).agg(
        F.sum("lines").alias("lines"), F.when(F.grouping("category") == 1, F.sum("firsts")).otherwise(F.sum("orders")).alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"), F.round(F.sum("exact"), 2).cast("double").alias("revenue"),
    )
    return summed.select(*[F.coalesce(name, F.lit(total)).alias(name) for name in dimensions], "lines", "orders", "quantity", "revenue")
