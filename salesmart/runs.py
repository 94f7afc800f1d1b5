"""Ready-to-run reports: each function reads the landed tables under ``tables_dir`` and returns
its result as a lazy DataFrame. The column rules and table operators they compose live in
``functions``, ``operators`` and ``plans``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.functions import casts, measures, ranges, rules, text
from salesmart.landed import Landed
from salesmart.operators import basket, quality, sampling
from salesmart.plans import api, assortment, catalog, dimensions, integrity, listings, outages, price_history, sales, schema_drift
from salesmart.schemas import CAFE_FLAGS


# Column rules over the raw catalogues and facts.

def trim_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Café catalogue with name and location stripped of outer spaces (absent names skipped)."""
    return text.trim_columns(Landed(spark, tables_dir).cafes, ["name", "location", "Name", "nickname"])


def cast_booleans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The café amenity flags as booleans (an absent listed flag is skipped)."""
    df = casts.cast_booleans(Landed(spark, tables_dir).cafes, CAFE_FLAGS + ["has_parking"])
    return df.select("_c0", *CAFE_FLAGS)


def _seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranges.parse_range(Landed(spark, tables_dir).cafes, "seats")


def normalize_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seat ranges without spaces around hyphens and with open ranges closed at 50."""
    cafes = Landed(spark, tables_dir).cafes
    return cafes.select("_c0", ranges.normalize_range(F.col("seats")).alias("seats"))


def range_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower and upper seat bounds of the normalised ranges."""
    return _seats(spark, tables_dir).select("_c0", "seats", "min_seats", "max_seats")


def range_midpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer midpoint of the seat bounds."""
    return _seats(spark, tables_dir).select("_c0", "min_seats", "max_seats", "avg_seats")


def establishment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishment type of every café listing."""
    df = casts.cast_booleans(_seats(spark, tables_dir), CAFE_FLAGS)
    df = df.withColumn("establishment_type", rules.establishment_type(F.col("avg_seats"), F.col("has_wifi"), F.col("has_sockets")))
    return df.select("_c0", "avg_seats", "has_wifi", "has_sockets", "establishment_type")


def _menu_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return casts.cast_doubles(Landed(spark, tables_dir).menu_items, ["price", "cost"])


def cast_doubles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu price and cost read as double."""
    return _menu_typed(spark, tables_dir).select("id", "price", "cost")


def gross_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross margin of every menu listing."""
    df = _menu_typed(spark, tables_dir)
    return df.select("id", "price", "cost", measures.gross_margin(F.col("price"), F.col("cost")).alias("gross_margin"))


def margin_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin as a percentage of price of every menu listing."""
    df = _menu_typed(spark, tables_dir)
    return df.select("id", "price", "cost", measures.margin_percentage(F.col("price"), F.col("cost")).alias("margin_percentage"))


def price_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price band of every menu listing."""
    df = _menu_typed(spark, tables_dir)
    return df.select("id", "price", rules.price_category(F.col("price")).alias("price_category"))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order times parsed in place."""
    return casts.parse_timestamp(Landed(spark, tables_dir).cafe_orders).select("id", "created_at")


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date text, hour, weekday and month of every stored order."""
    df = casts.parse_timestamp(Landed(spark, tables_dir).cafe_orders)
    return cal.calendar_parts(df, "created_at", with_period=False).select(
        "id", "created_at", "order_date", "order_hour", "day_of_week", "month_name"
    )


def day_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portuguese day period of every stored order."""
    df = cal.calendar_parts(casts.parse_timestamp(Landed(spark, tables_dir).cafe_orders), "created_at")
    return df.select("id", "order_hour", "day_period")


def line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line total of every stored order line."""
    lines = Landed(spark, tables_dir).cafe_order_lines
    return lines.select("id", "quantity", "unit_price", measures.line_total(F.col("quantity"), F.col("unit_price")).alias("total_price"))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu listings reduced to price, name and id."""
    return text.project_columns(Landed(spark, tables_dir).menu_items, ["price", "name", "id"])


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw menu categories, before any cleaning."""
    return Landed(spark, tables_dir).menu_items.select("category").distinct()


# The enriched tables and current dimensions.

def cafes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched café catalogue, one row per listing."""
    return catalog.cafes_table(Landed(spark, tables_dir).cafes)


def menu_items_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched menu catalogue, one row per listing."""
    return catalog.menu_items_table(Landed(spark, tables_dir).menu_items)


def orders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched orders, one row per stored order row."""
    return catalog.orders_table(Landed(spark, tables_dir).cafe_orders)


def order_items_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items with line totals, one row per stored line."""
    return catalog.order_items_table(Landed(spark, tables_dir).cafe_order_lines)


def current_cafes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current café dimension."""
    return Landed(spark, tables_dir).current_cafes()


def current_menu_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current menu dimension."""
    return Landed(spark, tables_dir).current_menu()


def current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per order id, with the number of stored copies."""
    return Landed(spark, tables_dir).current_orders(copies=True)


def current_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per order line id, with the number of stored copies."""
    return Landed(spark, tables_dir).current_lines(copies=True)


# Sales reports.

def revenue_by_day_period_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and revenue by day period and payment method."""
    return sales.revenue_by_day_period_payment(Landed(spark, tables_dir).current_orders())


def hourly_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per date and hour."""
    return sales.hourly_order_counts(Landed(spark, tables_dir).current_orders())


def weekday_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order counts and shares by weekday and hour."""
    return sales.weekday_hour_matrix(Landed(spark, tables_dir).current_orders())


def peak_hour_per_cafe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest hour of each café."""
    return sales.peak_hour_per_cafe(Landed(spark, tables_dir).current_orders())


def basket_stats_per_cafe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket size and value per café."""
    t = Landed(spark, tables_dir)
    return sales.basket_stats_per_cafe(t.current_orders(), t.current_lines())


def top_items_per_cafe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best-selling items of each café."""
    t = Landed(spark, tables_dir)
    return sales.top_items_per_cafe(t.current_orders(), t.current_lines())


def top_cafes_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten cafés with the highest revenue."""
    t = Landed(spark, tables_dir)
    return sales.top_cafes_by_revenue(t.current_orders(), t.current_cafes())


def cumulative_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and running revenue per café."""
    return sales.cumulative_daily_revenue(Landed(spark, tables_dir).current_orders())


def rolling_7day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day revenue and orders per café and active day."""
    return sales.rolling_7day_revenue(Landed(spark, tables_dir).current_orders())


def daily_revenue_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Café days more than three standard deviations from the café's mean."""
    return sales.daily_revenue_anomalies(Landed(spark, tables_dir).current_orders())


def orders_per_seat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per average seat of each café."""
    t = Landed(spark, tables_dir)
    return sales.orders_per_seat(t.current_orders(), t.current_cafes())


def cafe_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last order and active days per café."""
    return sales.cafe_activity_span(Landed(spark, tables_dir).current_orders())


def enriched_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide sales fact of order lines."""
    t = Landed(spark, tables_dir)
    return sales.enriched_order_lines(t.current_orders(), t.current_lines(), t.current_menu(), t.current_cafes())


def daily_cafe_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and items sold per café and day."""
    t = Landed(spark, tables_dir)
    return sales.daily_cafe_revenue(t.current_orders(), t.current_lines())


def monthly_cafe_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and average order value per café and month."""
    return sales.monthly_cafe_revenue(Landed(spark, tables_dir).current_orders())


def revenue_by_establishment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders per establishment type."""
    t = Landed(spark, tables_dir)
    return sales.revenue_by_establishment_type(t.current_orders(), t.current_cafes())


def menu_item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and revenue per menu item."""
    t = Landed(spark, tables_dir)
    return sales.menu_item_sales(t.current_lines(), t.current_menu())


def category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, quantity and revenue per menu category."""
    t = Landed(spark, tables_dir)
    return sales.category_sales(t.current_lines(), t.current_menu())


def item_gross_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross profit per menu item sold."""
    t = Landed(spark, tables_dir)
    return sales.item_gross_profit(t.current_lines(), t.current_menu())


def price_band_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, quantity and revenue per price band."""
    t = Landed(spark, tables_dir)
    return sales.price_band_sales(t.current_lines(), t.current_menu())


def dietary_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vegan and gluten-free shares of items sold per café."""
    t = Landed(spark, tables_dir)
    return sales.dietary_sales_share(t.current_orders(), t.current_lines(), t.current_menu())


def payment_mix_per_cafe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment method shares per café."""
    return sales.payment_mix_per_cafe(Landed(spark, tables_dir).current_orders())


def price_deviation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines charged off the catalogue price."""
    t = Landed(spark, tables_dir)
    return sales.price_deviation_lines(t.current_lines(), t.current_menu())


def cross_cafe_item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines selling another café's menu items."""
    t = Landed(spark, tables_dir)
    return sales.cross_cafe_item_lines(t.current_orders(), t.current_lines(), t.current_menu())


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate order value percentiles per café."""
    return sales.approx_order_value_quantiles(Landed(spark, tables_dir).current_orders())


def approx_distinct_items_per_cafe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct menu items sold per café."""
    t = Landed(spark, tables_dir)
    return sales.approx_distinct_items_per_cafe(t.current_orders(), t.current_lines())


def stratified_order_sample(spark: SparkSession, tables_dir: str, seed: int = 42, fraction: float = 0.1) -> DataFrame:
    """A reproducible tenth of each café's current orders."""
    return sampling.bernoulli_sample(Landed(spark, tables_dir).current_orders(), "id", fraction, seed)


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by month, establishment type and menu category, with all subtotals."""
    return sales.sales_cube(enriched_order_lines(spark, tables_dir))


def menu_price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of each menu listing while it was in force."""
    t = Landed(spark, tables_dir)
    return price_history.menu_price_periods(t.current_orders(), t.current_lines(), price_history.price_periods(t.raw("menu_items", True)))


def menu_engineering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each café's sold items by popularity and margin."""
    t = Landed(spark, tables_dir)
    return assortment.menu_engineering(t.current_orders(), t.current_lines(), t.current_menu())


def menu_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products missing from each café's menu that earn most in cafés of its type."""
    t = Landed(spark, tables_dir)
    return assortment.menu_recommendations(t.current_lines(), t.current_menu(), t.current_cafes())


# Market baskets.

def _baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket.baskets(Landed(spark, tables_dir).current_lines())


def item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs bought together in at least ten orders."""
    return basket.item_pairs(_baskets(spark, tables_dir), min_orders=10)


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item sets bought together in at least half a percent of orders."""
    return basket.frequent_itemsets(_baskets(spark, tables_dir), min_support=0.005)


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association rules with confidence at least 0.3."""
    return basket.association_rules(_baskets(spark, tables_dir), min_support=0.005, min_confidence=0.3)


# Integrity and reconciliation.

def duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids stored more than once."""
    return integrity.duplicate_order_ids(Landed(spark, tables_dir).cafe_orders)


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose order never arrived."""
    t = Landed(spark, tables_dir)
    suspects = integrity.possible_orphans(t.raw("cafe_order_lines", True), t.cafe_orders)
    return integrity.orphan_order_lines(dimensions.current_order_lines(suspects, copies_col=None), t.cafe_orders)


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders stored without lines."""
    t = Landed(spark, tables_dir)
    return integrity.orders_without_lines(t.current_orders(), t.cafe_order_lines)


def unknown_menu_item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold item ids missing from the menu."""
    t = Landed(spark, tables_dir)
    return integrity.unknown_menu_item_lines(t.current_lines(), t.menu_items)


def unknown_cafe_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order café ids missing from the café catalogue."""
    t = Landed(spark, tables_dir)
    return integrity.unknown_cafe_orders(t.current_orders(), t.cafes)


def order_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose amount disagrees with their lines."""
    t = Landed(spark, tables_dir)
    return integrity.order_total_mismatch(t.current_orders(), t.current_lines())


def cafe_listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute changes between consecutive café listings."""
    return listings.cafe_listing_changes(Landed(spark, tables_dir).cafes)


def cast_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typing failures per checked column of cafés, menu items and orders."""
    t = Landed(spark, tables_dir)
    cafes = t.cafes
    seat_min = ranges.range_bounds(ranges.normalize_range(F.col("seats")))[0]
    cafe_checks = [(c, F.col(c), casts.to_boolean(F.col(c))) for c in CAFE_FLAGS] + [("seats", F.col("seats"), seat_min)]
    menu_checks = [(c, F.col(c), casts.to_double(F.col(c))) for c in ("price", "cost")]
    order_checks = [("created_at", F.col("created_at"), casts.to_timestamp(F.col("created_at")))]
    return (
        quality.typing_failures(cafes, "cafes", cafe_checks)
        .unionByName(quality.typing_failures(t.menu_items, "menu_items", menu_checks))
        .unionByName(quality.typing_failures(t.cafe_orders, "cafe_orders", order_checks))
    )


# API call log.

def response_status_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API calls per hour and status."""
    return api.response_status_hourly(Landed(spark, tables_dir).api_responses)


def unusable_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful calls with unusable bodies, written to a new dead-letter folder."""
    return unusable_responses_dead_letter(spark, tables_dir)


def ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag between order time and fetch per fetch day."""
    return api.ingest_lag(Landed(spark, tables_dir).api_responses)


def api_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of failed calls per API endpoint."""
    return outages.api_outages(Landed(spark, tables_dir).api_responses)


def api_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types in the API's bodies."""
    return schema_drift.api_schema_drift(Landed(spark, tables_dir).api_responses)


def revenue_at_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily figures as known at the day's end, and final."""
    return api.revenue_at_close(Landed(spark, tables_dir).api_responses)


def replayed_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders returned by the API more than once."""
    return api.replayed_envelopes(Landed(spark, tables_dir).api_responses)


def envelope_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows split from the API responses."""
    from salesmart.sources.envelopes import envelope_orders as split

    return split(Landed(spark, tables_dir).api_responses)


def envelope_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item rows split from the API responses."""
    from salesmart.sources.envelopes import envelope_items as split

    return split(Landed(spark, tables_dir).api_responses)


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored order table read back unchanged."""
    from salesmart.sources.files import scan_parquet as read
    from salesmart.sources.tables import table_path

    return read(spark, table_path(tables_dir, "cafe_orders"))


# Jobs that write their output under the session's checkpoint folder.

def land_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the API log as JSON lines into a new landing folder and read it back."""
    from salesmart.schemas import API_RESPONSE_SCHEMA
    from salesmart.sinks.files import land_json as land
    from salesmart.workspace import new_folder

    folder = new_folder(spark, "landing")
    land(Landed(spark, tables_dir).api_responses, folder)
    return spark.read.schema(API_RESPONSE_SCHEMA).json(folder)


def export_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four enriched tables to a new curated Parquet layer; counts read back."""
    from salesmart.jobs.batch import export_curated as export
    from salesmart.workspace import new_folder

    t = Landed(spark, tables_dir)
    tables = {
        "cafes_table": catalog.cafes_table(t.cafes),
        "menu_items_table": catalog.menu_items_table(t.menu_items),
        "orders_table": catalog.orders_table(t.cafe_orders),
        "order_items_table": catalog.order_items_table(t.cafe_order_lines),
    }
    return export(spark, tables, new_folder(spark, "curated"))


def quarantine_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route stored order rows to a new order output and a quarantine; the quarantine read back."""
    from salesmart.jobs.batch import quarantine_orders
    from salesmart.workspace import new_folder

    _, quarantined = quarantine_orders(
        Landed(spark, tables_dir).cafe_orders, new_folder(spark, "orders-passed"), new_folder(spark, "orders-quarantine")
    )
    return quarantined


def unusable_responses_dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unusable responses with their reason to a new dead-letter folder; read back."""
    from salesmart.workspace import new_folder

    folder = new_folder(spark, "dead-letter")
    api.unusable_responses(Landed(spark, tables_dir).api_responses).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


# Forecasting and segmentation.

def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected hourly orders per café for the week after the latest order."""
    from salesmart.plans.forecast import demand_forecast as forecast

    return forecast(Landed(spark, tables_dir).current_orders())


def cafe_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Café segments by seats, amenities, volume, basket and time of day."""
    from salesmart.plans.segments import cafe_segments as segments

    t = Landed(spark, tables_dir)
    return segments(t.current_orders(), t.current_lines(), t.current_cafes())


def sales_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all sales reports to a new folder from one shared, co-partitioned computation of
    the current orders and lines; report names and rows written."""
    from salesmart.jobs.reports import publish_reports
    from salesmart.workspace import new_folder

    return publish_reports(spark, tables_dir, new_folder(spark, "reports"))


def labels_with_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label of the café, price and time rules, by default and with missing values apart."""
    from salesmart.plans.labels import label_counts

    t = Landed(spark, tables_dir)
    cafes, menu, orders = catalog.cafes_table(t.current_cafes()), catalog.menu_items_table(t.current_menu()), catalog.orders_table(t.current_orders())
    kind = rules.establishment_type(F.col("avg_seats"), F.col("has_wifi"), F.col("has_sockets"), null_label="Unknown")
    return (
        label_counts(cafes, "establishment_type", F.col("establishment_type"), kind)
        .unionByName(label_counts(menu, "price_category", F.col("price_category"), rules.price_category(F.col("price"), null_label="Unknown")))
        .unionByName(label_counts(orders, "day_period", F.col("day_period"), rules.day_period(F.col("order_hour"), null_label="Unknown")))
    )


def strict_cafe_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the café table to a new folder unless a value is unreadable; the values refused."""
    from salesmart.jobs.catalogue import RefusedValues, publish_cafes, refused_cafe_values
    from salesmart.workspace import new_folder

    cafes = Landed(spark, tables_dir).cafes
    try:
        publish_cafes(cafes, new_folder(spark, "published-cafes"))
    except RefusedValues:
        pass  # the refused values are the result
    return refused_cafe_values(cafes)
