"""Item classes, recommendations, restated days and schema drift on made-up rows."""

from pyspark.sql import functions as F

from salesmart.plans.api import revenue_at_close
from salesmart.plans.assortment import menu_engineering, menu_recommendations
from salesmart.plans.schema_drift import api_schema_drift, body_fields


def test_fields_of_bodies():
    assert body_fields('{"a": 9, "b": [9.0, 1e2, {"a": null}], "b": [true, {"c": ""}, {"c": []}]}') == {
        ("$", "object"): 1, ("$.a", "integer"): 1, ("$.b", "array"): 1, ("$.b[]", "boolean"): 1, ("$.b[]", "object"): 2, ("$.b[].c", "string"): 1, ("$.b[].c", "array"): 1}
    assert body_fields("9.0") == {("$", "decimal"): 1}
    for bad in (None, "", " ", "{} {}", "{", "NaN", "[Infinity]", "{'a': 1}", "[" * 200_000):
        assert body_fields(bad) == {}


def test_drift_of_no_responses(spark):
    assert api_schema_drift(spark.createDataFrame([], "status int, body string, requested_at timestamp")).count() == 0


def test_classes_of_items(spark):
    orders = spark.createDataFrame([(1, 7), (2, 8), (3, None)], "id bigint, establishment_id bigint")
    lines = [(1, 1, 10), (1, 2, 10), (1, 3, 1), (1, 4, 1), (1, 5, 0), (2, 4, 1), (3, 1, 99), (1, 9, 99)]
    menu = [("1", 5.0), ("2", 1.0), ("3", 5.0), ("4", 1.0), ("5", 1.0), ("9", None), ("x", 1.0)]
    found = menu_engineering(
        orders, spark.createDataFrame(lines, "order_id bigint, menu_item_id bigint, quantity bigint"), spark.createDataFrame(menu, "id string, gross_margin double"))
    assert sorted((r.establishment_id, r.menu_item_id, r.item_class) for r in found.collect()) == [
        (7, 1, "Star"), (7, 2, "Plowhorse"), (7, 3, "Puzzle"), (7, 4, "Dog"), (8, 4, "Star")]


def test_recommended_products_are_not_on_the_menu(spark):
    cafes = spark.createDataFrame([("1", "Large"), ("2", "Large"), ("3", "Small")], "id string, establishment_type string")
    menu = [(str(k), " 1", f"Tea  {k}") for k in range(8)] + [("20", "2", "tea 7"), ("21", "2", None), ("22", "9", "x"), ("23", "3", "Tea 1")]
    lines = [(k, 1, float(10 + k)) for k in range(8)] + [(20, 1, 1.0), (22, 1, 99.0), (23, 1, None)]
    found = menu_recommendations(
        spark.createDataFrame(lines, "menu_item_id bigint, quantity bigint, unit_price double"), spark.createDataFrame(menu, "id string, establishment_id string, name string"), cafes)
    assert sorted(map(tuple, found.collect())) == [(2, n, f"tea {7 - n}", 17.0 - n) for n in range(1, 6)]


def test_late_orders_restate_a_day(spark):
    body = '{{"order": {{"id": {}, "created_at": "2024-03-01 10:00", "total_amount": {}}}}}'
    calls = [(1, "2024-03-01 11:00", body.format(1, 5)), (2, "2024-03-02 00:00", body.format(2, 7.5)), (3, "2024-03-09 00:00", body.format(1, 99))]
    calls = spark.createDataFrame(calls, "response_id bigint, t string, body string").withColumn("requested_at", F.col("t").cast("timestamp"))
    assert [tuple(r)[:5] for r in revenue_at_close(calls).collect()] == [("2024-03-01", 1, 5.0, 2, 12.5)]
