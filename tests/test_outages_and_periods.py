"""Outages, price periods and the sales cube on small tables worked out by hand (all made up)."""

import datetime as dt

from pyspark.sql import functions as F

from salesmart.plans.outages import api_outages
from salesmart.plans.price_history import listing_date, menu_price_periods, price_periods
from salesmart.plans.sales import sales_cube

CALLS = "url string, response_id bigint, requested_at timestamp, status int"


def at(hour, minute=0):
    return dt.datetime(2024, 3, 1, hour, minute, tzinfo=dt.timezone.utc)


def test_outages_go_on_over_the_borders_of_spans(spark):
    calls = [
        ("a", 1, at(0), 500), ("a", 2, at(0, 10), 200), ("a", 3, at(0, 50), None), ("a", 5, at(1, 5), 503), ("a", 6, at(3, 59), 429), ("a", 7, at(4), 200),
        ("a", 8, at(5, 1), 404), ("a", 9, at(5, 2), 200), ("a", 10, at(5, 59), 404), ("a", 11, at(6), 200), ("a", 12, at(7), 500),
        ("b", 4, at(1), 200), ("b", 13, at(7), 500), ("b", 14, at(7), 200),
    ]
    found = api_outages(spark.createDataFrame(calls, CALLS).repartition(4)).orderBy("first_response_id").collect()
    assert [(r.url, r.first_response_id, r.failed_calls, r.outage_seconds) for r in found] == [
        ("a", 1, 1, 600), ("a", 3, 3, 11400), ("a", 8, 1, 60), ("a", 10, 1, 60), ("a", 12, 1, None), ("b", 13, 1, 0)]
    assert api_outages(spark.createDataFrame([], CALLS)).count() == 0


def test_span_length_does_not_matter(spark, tables):
    calls = spark.read.parquet(f"{tables}/api_responses.parquet")
    hourly, daily = (sorted(map(str, api_outages(calls, seconds).collect())) for seconds in (3600, 7 * 86400))
    assert hourly == daily and hourly


def test_listing_dates(spark):
    texts = ["2024-02-29", " 2024/03/01\t", "01/03/2024", "2023-02-29", "1/3/2024", "2024-03-01 10:00", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(listing_date(F.col("t"))).collect()
    assert [str(r[0]) for r in found] == ["2024-02-29", "2024-03-01", "2024-03-01", "None", "None", "None", "None", "None"]


def test_each_dated_line_counts_in_one_period(spark):
    menu = [("3", "2024-02-01", "10", "4", 1), ("3", "2024-02-01", "11", "5", 2), ("3", "2024-03-01", "12", None, 3), ("4", None, "1", "1", 4), ("x", "2024-01-01", "1", "1", 5)]
    periods = price_periods(spark.createDataFrame(menu, "id string, created_at string, price string, cost string, stored_order bigint"))
    orders = spark.createDataFrame([(k, f"2024-{day} 12:00") for k, day in enumerate(["01-05", "02-01", "02-29", "03-01", "13-01"])], "id bigint, created_at string")
    lines = [(k, 3, k, 2, 10.0) for k in range(5)] + [(9, 9, 1, 1, 1.0), (10, 3, 77, 1, 1.0)]
    lines = spark.createDataFrame(lines, "id bigint, menu_item_id bigint, order_id bigint, quantity bigint, unit_price double")
    found = menu_price_periods(orders, lines, periods).orderBy("menu_item_id", "listed_on").collect()
    assert [(r.menu_item_id, str(r.listed_on), str(r.next_listed_on), r.price, r.quantity, r.revenue, r.gross_profit) for r in found] == [
        (3, "2024-02-01", "2024-03-01", 11.0, 6, 60.0, 30.0), (3, "2024-03-01", "None", 12.0, 2, 20.0, None), (4, "None", "None", 1.0, 0, None, None)]


def test_cube_counts_an_order_once_at_each_level(spark):
    lines = [(1, "2024-01-05", "Large Cafe", "Tea ", 1, 2.0), (1, "2024-01-05", "Large Cafe", "food", 2, 3.0), (2, "2024-01-06", "Large Cafe", "food", None, None), (3, None, None, None, 1, 1.005)]
    lines = spark.createDataFrame(lines, "order_id bigint, order_date string, establishment_type string, category string, quantity bigint, total_price double")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in sales_cube(lines).collect()}
    assert found["All", "All", "All"] == (4, 3, 4, 6.01)
    assert found["2024-01", "All", "All"] == (3, 2, 3, 5.0)
    assert found["All", "Large Cafe", "food"] == (2, 2, 2, 3.0)
    assert found["2024-01", "Large Cafe", "tea"] == (1, 1, 1, 2.0)
    assert found["Unknown", "Unknown", "Unknown"] == (1, 1, 1, 1.01)
    assert sum(cell[0] for key, cell in found.items() if "All" not in key) == 4
