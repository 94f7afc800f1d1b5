"""The daily sales mart: refreshed dates, late orders, replays and a refresh that stopped halfway."""

import datetime as dt
import json
import os

import pytest

from salesmart.schemas import API_RESPONSE_SCHEMA
from salesmart.sinks import land_json
from salesmart.streaming import mart as mart_module
from salesmart.streaming import refresh_sales_mart, sales_mart


def _response(number, order=None, items=()):
    # An order envelope made up for the test: (id, time) and (id, order, menu item, quantity, price).
    body = {"items": [dict(zip(("id", "order_id", "menu_item_id", "quantity", "unit_price"), item)) for item in items]}
    if order:
        body["order"] = {"id": order[0], "created_at": order[1]}
    return (number, "https://api.example.com/orders", dt.datetime(2024, 5, 1), 200, json.dumps(body), None)


FIRST = [
    _response(1, (1, "2024-01-01 08:00"), [(10, 1, 7, 2, 1.005), (11, 1, None, None, None)]),
    _response(2, (2, "2024-01-02 08:00"), [(12, 2, 7, 1, 3.0), (13, 3, 7, 5, 1.0), (14, 4, 8, 1, 1.0)]),
    _response(3, (5, "2024-01-03 08:00")),
]
#: Order 3 arrives after its item, order 4 has no readable time, and the rest was fetched before.
SECOND = [
    _response(4, (3, "2024-01-01 23:59"), [(12, 1, 9, 9, 9.0)]),
    _response(5, (4, "soon")),
    _response(6, (2, "2024-01-09 08:00"), [(15, 6, 7, 1, 1.0)]),
]
BUILT = [("2024-01-01", None, 1, 0, None, 0), ("2024-01-01", 7, 1, 2, 2.01, 0), ("2024-01-02", 7, 1, 1, 3.0, 0)]
REFRESHED = [("2024-01-01", None, 1, 0, None, 1), ("2024-01-01", 7, 2, 7, 7.01, 1), ("2024-01-02", 7, 1, 1, 3.0, 0)]


def _land(spark, rows, folder):
    land_json(spark.createDataFrame(rows, API_RESPONSE_SCHEMA), folder)


def _rows(spark, folder):
    return [tuple(row) for row in sales_mart(spark, folder).orderBy("order_date", "menu_item_id").collect()]


def _files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(f"{folder}/mart") for name in names if name.endswith(".parquet")}


def test_only_touched_dates_are_rebuilt(spark, tmp_path):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "sales")
    _land(spark, FIRST, landing)
    refresh_sales_mart(spark, landing, folder)
    assert _rows(spark, folder) == BUILT
    before = _files(folder)
    _land(spark, SECOND, landing)
    refresh_sales_mart(spark, landing, folder)
    assert _rows(spark, folder) == REFRESHED
    after = _files(folder)
    assert {path for path in before if after.get(path) == before[path]} == {path for path in before if "2024-01-02" in path}
    _land(spark, SECOND + FIRST, landing)
    refresh_sales_mart(spark, landing, folder)
    refresh_sales_mart(spark, landing, folder)
    assert _files(folder) == after


@pytest.mark.parametrize("stops_at", ["_new_lines", "_replace_dates"])
def test_a_refresh_that_stopped_is_completed(spark, tmp_path, monkeypatch, stops_at):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "sales")
    _land(spark, FIRST, landing)
    refresh_sales_mart(spark, landing, folder)
    _land(spark, SECOND, landing)

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(mart_module, stops_at, stop)
        with pytest.raises(Exception, match="stopped for the test"):
            refresh_sales_mart(spark, landing, folder)
    refresh_sales_mart(spark, landing, folder)
    assert _rows(spark, folder) == REFRESHED


def test_responses_without_sales_give_an_empty_mart(spark, tmp_path):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "sales")
    _land(spark, [_response(1)], landing)
    refresh_sales_mart(spark, landing, folder)
    assert _rows(spark, folder) == []
