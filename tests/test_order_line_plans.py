"""How often order lines are shuffled, and which of them, where the catalogues are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from salesmart.operators.latest import latest_by_key
from salesmart.plans import sales

ORDER = "created_at string, establishment_id bigint, id bigint, payment_method string, total_amount double"
LINE = "id bigint, menu_item_id bigint, order_id bigint, quantity bigint, unit_price double, stored_order bigint"


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _fact(spark):
    orders = spark.createDataFrame([("2024-01-01 08:00", 7, 1, "pix", 2.5), ("2024-02-01 08:00", 8, 2, "pix", 2.5)], ORDER)
    rows = [(1, 3, 1, 2, 2.5, 0), (2, 4, 1, 1, 1.0, 1), (3, 3, 1, None, 2.5, 2), (4, 3, 2, 1, 2.5, 3), (5, 9, 6, 1, 2.0, 4)]
    menu = spark.createDataFrame([("3", "Latte", "coffee", "Budget"), ("4", "Cake", " Food", "Budget")], "id string, name string, category string, price_category string")
    cafes = spark.createDataFrame([("7", "Standard Cafe")], "id string, establishment_type string")
    return sales.enriched_order_lines(orders, spark.createDataFrame(rows, LINE), menu, cafes)


def test_current_rows_are_ranked_before_they_are_shuffled(spark):
    lines = spark.createDataFrame([(1, 3, 5, 2, 2.5, 0), (1, 3, 6, None, 2.5, 1), (2, 4, 5, 1, 1.0, 2)], LINE)
    current = latest_by_key(lines, ["id"], F.col("stored_order"), ["id", "order_id", "quantity"])
    assert sorted(map(tuple, current.collect())) == [(1, 6, None), (2, 5, 1)]
    assert "WindowGroupLimit" in _plan(current).split("Exchange")[1]


def test_wide_fact_is_summed_per_order_without_another_shuffle(spark, no_broadcast):
    fact = _fact(spark)
    shuffles = lambda df: len(re.findall("Exchange hashpartitioning", _plan(df)))
    assert shuffles(fact.groupBy("order_id").agg(F.sum("quantity"), F.max("establishment_type"))) == shuffles(fact)


def test_cube_counts_orders_without_a_table_of_them(spark, no_broadcast):
    cube = sales.sales_cube(_fact(spark))
    assert not re.search(r"Aggregate\(keys=\[order_id", _plan(cube))
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in cube.collect()}
    assert rows["All", "All", "All"] == (5, 3, 5, 10.5)
    assert rows["2024-01", "All", "All"] == (3, 1, 3, 6.0)
    assert rows["All", "All", "coffee"] == (3, 2, 3, 7.5)
    assert rows["2024-01", "Standard Cafe", "food"] == (1, 1, 1, 1.0)
