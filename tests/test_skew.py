"""A menu item holding a third of all order lines: with broadcasts off and skew splitting set to
trigger on small partitions, the wide fact still has one row per line with the right
attributes."""

from pyspark.sql import functions as F

from salesmart.plans import sales


def test_hot_item_join_is_split_and_complete(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        n = 30000
        lines = spark.range(n).select(
            F.col("id"),
            F.when(F.col("id") % 3 == 0, F.lit(3)).otherwise(F.col("id") % 200 + 10).alias("menu_item_id"),
            F.floor(F.col("id") / 3).cast("bigint").alias("order_id"),
            F.lit(1).cast("bigint").alias("quantity"),
            F.lit(2.5).alias("unit_price"),
        )
        orders = spark.range(n // 3 + 1).select(
            F.lit("2024-01-01 08:00").alias("created_at"), F.lit(7).cast("bigint").alias("establishment_id"), F.col("id"),
            F.lit("pix").alias("payment_method"), F.lit(2.5).alias("total_amount"),
        )
        menu = spark.range(300).select(
            F.col("id").cast("string").alias("id"), F.lit("Item").alias("name"), F.lit("coffee").alias("category"),
            F.lit("Budget").alias("price_category"),
        )
        cafes = spark.createDataFrame([("7", "Standard Cafe")], "id string, establishment_type string")
        fact = sales.enriched_order_lines(orders, lines, menu, cafes)
        rows = fact.groupBy("item_name", "establishment_type").agg(F.count(F.lit(1)).alias("n")).collect()
        assert [(r.item_name, r.establishment_type, r.n) for r in rows] == [("Item", "Standard Cafe", n)]
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
