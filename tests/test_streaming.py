"""Incremental loads from a landing folder: each order and item once, across runs and restarts."""

import datetime as dt
import json


from salesmart.schemas import API_RESPONSE_SCHEMA
from salesmart.sinks import land_json
from salesmart.streaming import cafe_totals, count_orders, hourly_revenue, hourly_revenue_by_cafe, load_incremental


def _body(order_id, cafe, amount, items):
    # An order envelope made up for the test.
    return json.dumps({"order": {"created_at": "2024-01-01 08:05", "establishment_id": cafe, "id": order_id, "payment_method": "pix", "total_amount": amount},
                       "items": [{"id": i, "menu_item_id": 3, "order_id": order_id, "quantity": 2, "unit_price": 1.005} for i in items]})


def _responses(spark, rows):
    base = dt.datetime(2024, 1, 1, 9)
    data = [(rid, "https://api.example.com/orders", base + dt.timedelta(minutes=rid), 200, body, None) for rid, body in rows]
    return spark.createDataFrame(data, API_RESPONSE_SCHEMA)


def test_load_incremental_runs_and_restarts(spark, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    orders, items = str(tmp_path / "orders"), str(tmp_path / "items")
    first = [(1, _body(10, 7, 6.0, [100, 101])), (2, "{}"), (3, _body(10, 7, 9.9, [100, 101]))]
    land_json(_responses(spark, first), landing)
    load_incremental(spark, landing, ckpt, orders, items)
    second = [(4, _body(11, 8, 2.0, [])), (5, _body(10, 7, 1.0, [100])), (6, '{"items": [{"id": 102, "quantity": 1, "unit_price": 2}]}')]
    land_json(_responses(spark, second), landing)
    load_incremental(spark, landing, ckpt, orders, items)
    load_incremental(spark, landing, ckpt, orders, items)

    got_orders = sorted((r.id, r.total_amount, r.order_hour) for r in spark.read.parquet(orders).collect())
    assert got_orders == [(10, 6.0, 8), (11, 2.0, 8)]
    got_items = sorted((r.id, r.total_price) for r in spark.read.parquet(items).collect())
    assert got_items == [(100, 2.01), (101, 2.01), (102, 2.0)]


def test_order_totals_count_each_order_from_its_earliest_response(spark, tmp_path):
    landing, ckpt, out = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    land_json(_responses(spark, [(2, _body(10, 7, 9.0, [])), (1, _body(10, 7, 6.0, [])), (3, _body(11, 7, 1.25, []))]), landing)
    count_orders(spark, landing, ckpt, out)
    land_json(_responses(spark, [(4, _body(10, 7, 5.0, [])), (5, _body(12, None, 2.0, []))]), landing)
    for _ in range(2):  # a run without new responses changes nothing
        count_orders(spark, landing, ckpt, out)
        got = sorted((r.establishment_id or -1, r.orders, r.revenue, r.last_order_id) for r in cafe_totals(spark, out).collect())
        assert got == [(-1, 1, 2.0, 12), (7, 2, 7.25, 11)]
    hour = dt.datetime(2024, 1, 1, 8)
    assert [tuple(r) for r in hourly_revenue(spark, out).collect()] == [(hour, 3, 9.25)]
    assert {tuple(r) for r in hourly_revenue_by_cafe(spark, out).collect()} == {(7, hour, 2, 7.25), (None, hour, 1, 2.0)}


def test_order_totals_of_responses_without_orders_are_empty(spark, tmp_path):
    landing, ckpt, out = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    land_json(_responses(spark, [(1, "{}")]), landing)
    count_orders(spark, landing, ckpt, out)
    assert cafe_totals(spark, out).collect() == []
