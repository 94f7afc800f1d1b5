"""What each café sells and could sell: classes of its items, and products it lacks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import exact_sum, line_total
from salesmart.functions.rules import classify
from salesmart.plans.keys import integer_id


def menu_engineering(orders: DataFrame, lines: DataFrame, menu: DataFrame, popular_percent: int = 70) -> DataFrame:
    """Each café's sold items as Star, Plowhorse, Puzzle or Dog.

    Popular items sell at least ``popular_percent`` of the café's mean quantity; profitable ones have at
    least its mean gross margin, weighted by quantity. Both are compared without division, so nothing
    is rounded."""
    cafes = orders.where("establishment_id is not null").select(F.col("id").alias("order_id"), "establishment_id")
    sold = lines.join(cafes, "order_id").groupBy("establishment_id", "menu_item_id").agg(F.sum("quantity").alias("quantity")).where("quantity > 0")
    margins = menu.select(integer_id(F.col("id")).alias("menu_item_id"), "gross_margin").where("menu_item_id is not null and gross_margin is not null")
    items = sold.join(margins, "menu_item_id")
    exact = F.col("gross_margin").cast("decimal(16,2)")
    totals = items.groupBy("establishment_id").agg(
        F.count("*").alias("items"), F.sum("quantity").alias("total"), F.sum(F.col("quantity").cast("decimal(18,0)") * exact).alias("margins")
    )
    popular = F.col("quantity") * F.col("items") * 100 >= F.col("total") * popular_percent
    profitable = exact * F.col("total").cast("decimal(20,0)") >= F.col("margins")
    item_class = classify([(popular & profitable, "Star"), (popular, "Plowhorse"), (profitable, "Puzzle")], "Dog")
    return items.join(totals, "establishment_id").select("establishment_id", "menu_item_id", "quantity", "gross_margin", item_class.alias("item_class"))


def product_name(name: Column) -> Column:
    """Menu item name as a product: lower case, white space runs as one space, none outside; NULL if blank."""
    return F.nullif(F.lower(F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), r"\s+", " ")), F.lit(""))


def menu_recommendations(lines: DataFrame, menu: DataFrame, cafes: DataFrame, k: int = 5) -> DataFrame:
    """For each café the ``k`` products missing from its menu that earn most in cafés of its type.

    A café with m products finds its own among the first m + k of its type, so it meets only these and
    not every product."""
    known = cafes.select(integer_id(F.col("id")).alias("establishment_id"), "establishment_type").where("establishment_id is not null")
    items = menu.select(
        integer_id(F.col("id")).alias("menu_item_id"), integer_id(F.col("establishment_id"), strip=True).alias("establishment_id"), product_name(F.col("name")).alias("product")
    )
    items = items.where("product is not null").join(known, "establishment_id")
    earned = lines.groupBy("menu_item_id").agg(exact_sum(line_total(F.col("quantity"), F.col("unit_price"))).alias("earned"))
    products = items.join(earned, "menu_item_id").groupBy("establishment_type", "product").agg(F.round(F.sum("earned"), 2).alias("exact")).where("exact > 0")
    menus = items.select("establishment_id", "product").distinct()
    wanted = known.join(menus.groupBy("establishment_id").agg(F.count("*").alias("own")), "establishment_id", "left")
    wanted = wanted.withColumn("places", F.coalesce("own", F.lit(0)) + k)
    deepest = wanted.agg(F.max("places")).first()[0] or 0
    best = Window.partitionBy("establishment_type").orderBy(F.desc("exact"), "product")
    ranked = products.withColumn("place", F.row_number().over(best)).where(F.col("place") <= deepest)
    met = wanted.select("establishment_id", "establishment_type", F.explode(F.sequence(F.lit(1), F.col("places").cast("int"))).alias("place")).join(ranked, ["establishment_type", "place"])
    missing = met.join(menus, ["establishment_id", "product"], "left_anti")
    position = F.row_number().over(Window.partitionBy("establishment_id").orderBy("place"))
    return missing.withColumn("position", position).where(F.col("position") <= k).select("establishment_id", "position", "product", F.col("exact").cast("double").alias("type_revenue"))
