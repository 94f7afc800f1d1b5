"""Market-basket analysis over order lines.

A basket is the set of distinct menu items of one order. Pair counting prunes with the Apriori
property first (a pair can only reach the minimum if both items do), then joins each order's
frequent items with themselves on ``order_id``; the join key is the order, so a hot item does not
make a hot join key, and the following group-by on the pair combines map-side. Baskets are
bounded by the size of one order. Item sets of any size use Spark ML's FP-growth, which is exact
and distributed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(lines: DataFrame, order_col: str = "order_id", item_col: str = "menu_item_id", quantity_col: str | None = "quantity") -> DataFrame:
    """Distinct (order_id, item) pairs over lines with a positive quantity."""
    if quantity_col:
        lines = lines.where(F.col(quantity_col) > 0)
    return (
        lines.where(F.col(order_col).isNotNull() & F.col(item_col).isNotNull())
        .select(F.col(order_col).alias("order_id"), F.col(item_col).alias("item"))
        .distinct()
    )


def basket_count(basket_rows: DataFrame) -> int:
    """Number of non-empty baskets (a single scalar brought to the driver)."""
    return basket_rows.agg(F.countDistinct("order_id").alias("n")).first()["n"]


def item_pairs(basket_rows: DataFrame, min_orders: int = 10, total: int | None = None) -> DataFrame:
    """Pairs (item_a < item_b) found together in at least ``min_orders`` baskets, with
    ``orders``, ``support`` = orders / baskets and ``lift`` = support / (share_a * share_b)."""
    total = basket_count(basket_rows) if total is None else total
    item_orders = basket_rows.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    frequent = item_orders.where(F.col("n") >= min_orders)
    kept = basket_rows.join(frequent.select("item"), on="item", how="left_semi")
    a = kept.select("order_id", F.col("item").alias("item_a"))
    b = kept.select("order_id", F.col("item").alias("item_b"))
    pairs = (
        a.join(b, on="order_id")
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    na = frequent.select(F.col("item").alias("item_a"), F.col("n").alias("na"))
    nb = frequent.select(F.col("item").alias("item_b"), F.col("n").alias("nb"))
    b_total = F.lit(float(total)) if total else F.lit(None).cast("double")
    support = F.col("orders") / b_total
    return (
        pairs.join(na, "item_a")
        .join(nb, "item_b")
        .select(
            "item_a",
            "item_b",
            F.col("orders").cast("bigint").alias("orders"),
            support.alias("support"),
            (support / ((F.col("na") / b_total) * (F.col("nb") / b_total))).alias("lift"),
        )
    )


def _fit_fp_growth(basket_rows: DataFrame, min_support: float, min_confidence: float):
    from pyspark.ml.fpm import FPGrowth

    transactions = basket_rows.groupBy("order_id").agg(F.collect_set("item").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(transactions)
    return model


def frequent_itemsets(basket_rows: DataFrame, min_support: float = 0.005, total: int | None = None) -> DataFrame:
    """Every item set whose basket count is at least ``min_support`` x baskets: items ascending,
    size, orders and support."""
    total = basket_count(basket_rows) if total is None else total
    model = _fit_fp_growth(basket_rows, min_support, 1.0)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("orders"),
        (F.col("freq") / F.lit(float(total))).alias("support"),
    )


def association_rules(basket_rows: DataFrame, min_support: float = 0.005, min_confidence: float = 0.3) -> DataFrame:
    """Rules A -> c from the frequent sets S = A + {c}: orders = count(S),
    confidence = count(S) / count(A), lift = confidence / share of c."""
    model = _fit_fp_growth(basket_rows, min_support, min_confidence)
    counts = model.freqItemsets.select(F.array_sort("items").alias("_set"), F.col("freq"))
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
        "lift",
    )
    rules = rules.withColumn("_set", F.array_sort(F.concat("antecedent", F.array("consequent"))))
    return rules.join(counts, "_set").select(
        "antecedent",
        F.col("consequent").cast("bigint").alias("consequent"),
        F.col("freq").cast("bigint").alias("orders"),
        "confidence",
        "lift",
    )
