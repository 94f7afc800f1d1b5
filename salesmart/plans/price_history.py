"""Sales of each menu listing while it was in force.

Every sale belongs to the last listing at or before its day. Comparing each sale with all listings of
its item would multiply the rows of much-sold, often relisted items. Instead sales are summed per
item and day, put in one order with the listings, and each day takes the listing before it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.casts import to_double, to_timestamp
from salesmart.functions.measures import exact_sum, line_total
from salesmart.operators.latest import latest_by_key
from salesmart.plans.keys import integer_id
from salesmart.sources.files import STORED_ORDER


def listing_date(text: Column) -> Column:
    """Text as a date, written yyyy-MM-dd, yyyy/MM/dd or dd/MM/yyyy; NULL for anything else."""
    text = F.regexp_replace(text, r"^\s+|\s+$", "")
    text = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1")
    text = F.regexp_replace(text, r"^([0-9]{4})/([0-9]{2})/([0-9]{2})$", "$1-$2-$3")
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))


def price_periods(raw_menu_items: DataFrame, order_col: str = STORED_ORDER) -> DataFrame:
    """One row per menu item id and listing date, the last stored one: price and cost, and the date of the
    next listing. ``first`` marks an item's first listing, which also covers the time before it."""
    listings = raw_menu_items.select(
        integer_id(F.col("id")).alias("menu_item_id"), listing_date(F.col("created_at")).alias("listed_on"),
        to_double(F.col("price")).alias("price"), to_double(F.col("cost")).alias("cost"), F.col(order_col).alias("_stored"),
    )
    listings = latest_by_key(listings.where("menu_item_id is not null"), ["menu_item_id", "listed_on"], F.col("_stored"), ["menu_item_id", "listed_on", "price", "cost"])
    in_time = Window.partitionBy("menu_item_id").orderBy(F.col("listed_on").asc_nulls_first())
    return listings.withColumns({"next_listed_on": F.lead("listed_on").over(in_time), "first": F.row_number().over(in_time) == 1})


def menu_price_periods(orders: DataFrame, lines: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` with the quantity, exact revenue and gross profit of the order lines sold in each.
    Lines without a dated order are left out."""
    dated = orders.select(F.col("id").alias("order_id"), to_timestamp(F.col("created_at")).cast("date").alias("day")).where("day is not null")
    sold = lines.join(dated, "order_id").groupBy("menu_item_id", "day").agg(
        F.sum("quantity").alias("sold"), exact_sum(line_total(F.col("quantity"), F.col("unit_price"))).alias("taken")
    )
    first_day = F.when(F.col("first"), F.lit("0001-01-01").cast("date")).otherwise(F.col("listed_on"))
    listing = F.struct("listed_on", "next_listed_on", "price", "cost").alias("listing")
    events = periods.select("menu_item_id", first_day.alias("day"), listing).unionByName(sold, allowMissingColumns=True)
    # A listing sorts before the sales of its own day, which have none.
    so_far = Window.partitionBy("menu_item_id").orderBy("day", F.col("listing").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("listing", F.last("listing", ignorenulls=True).over(so_far)).where("listing is not null")
    sums = events.groupBy("menu_item_id", "listing").agg(F.sum("sold").alias("sold"), F.sum("taken").alias("taken"))
    cost = F.col("sold").cast("decimal(18,0)") * F.col("listing.cost").cast("decimal(20,8)")
    return sums.select(
        "menu_item_id", "listing.*", F.coalesce("sold", F.lit(0)).alias("quantity"), F.round("taken", 2).cast("double").alias("revenue"),
        F.round(F.col("taken") - cost, 2).cast("double").alias("gross_profit"),
    )
