"""Reports whose result SQL cannot state exactly: checked against brute force or their bounds."""

import datetime as dt
import math


from salesmart import runs
from salesmart.operators import column_profile
from salesmart.plans.forecast import demand_forecast


def test_quantiles_lie_within_rank_bounds(spark, tables):
    orders = runs.current_orders(spark, tables).where("establishment_id is not null and total_amount is not null")
    values = {}
    for r in orders.select("establishment_id", "total_amount").collect():
        values.setdefault(r.establishment_id, []).append(r.total_amount)
    for r in runs.approx_order_value_quantiles(spark, tables).collect():
        vs = sorted(values[r.establishment_id])
        n = len(vs)
        assert r.orders == n
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == p]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_stratified_sample_sizes(spark, tables):
    orders = runs.current_orders(spark, tables)
    kept = runs.stratified_order_sample(spark, tables)
    assert kept.count() == kept.select("id").distinct().count()
    n_all = {r[0]: r[1] for r in orders.groupBy("establishment_id").count().collect()}
    n_kept = {r[0]: r[1] for r in kept.groupBy("establishment_id").count().collect()}
    for cafe, n in n_all.items():
        assert abs(n_kept.get(cafe, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert sorted(r.id for r in kept.collect()) == sorted(r.id for r in runs.stratified_order_sample(spark, tables).collect())


def test_typing_failure_report(spark, tables):
    rows = {(r.table_name, r.column_name): r for r in runs.cast_failure_report(spark, tables).collect()}
    orders = spark.read.parquet(f"{tables}/cafe_orders.parquet")
    bad = orders.where("created_at is not null and try_cast(trim(created_at) as timestamp) is null").count()
    r = rows[("cafe_orders", "created_at")]
    assert r.row_count == orders.count() and r.failed_count == bad and r.null_count == orders.where("created_at is null").count()
    assert (r.example_value is None) == (bad == 0)


def test_column_profile(spark):
    df = spark.createDataFrame([(1, "a", 1.5), (None, "", 2.0), (3, None, None)], "a int, b string, c double")
    got = [tuple(r) for r in column_profile(df).collect()]
    assert got == [("a", 1, 2, "int"), ("b", 2, 1, "string"), ("c", 3, 2, "double")]


def test_forecast_matches_seasonal_mean(spark):
    # Three weeks of made-up orders for one café: 2 orders every Monday 09:00, 1 every Tuesday 10:00.
    start = dt.datetime(2024, 1, 1)  # a Monday
    rows = []
    for w in range(3):
        monday = start + dt.timedelta(weeks=w)
        rows += [(f"{monday + dt.timedelta(hours=9):%Y-%m-%d %H:%M}", 7, 100 * w + i, "pix", 1.0) for i in range(2)]
        rows += [(f"{monday + dt.timedelta(days=1, hours=10):%Y-%m-%d %H:%M}", 7, 100 * w + 50, "pix", 1.0)]
    orders = spark.createDataFrame(rows, "created_at string, establishment_id bigint, id bigint, payment_method string, total_amount double")
    out = demand_forecast(orders, weeks=3, horizon_start=dt.datetime(2024, 1, 22))
    got = {(r.day_of_week, r.order_hour): r.expected_orders for r in out.collect()}
    assert len(got) == 168
    assert got[("Monday", 9)] == 2.0 and got[("Tuesday", 10)] == 1.0
    assert sum(got.values()) == 3.0


def test_forecast_covers_cafes_without_recent_orders(spark):
    rows = [("2023-01-02 09:00", 1, 1, "pix", 1.0), ("2023-01-09 09:10", 1, 2, "pix", 1.0), ("2024-01-15 10:00", 2, 3, "pix", 1.0)]
    out = demand_forecast(spark.createDataFrame(rows, "created_at string, establishment_id bigint, id bigint, payment_method string, total_amount double"))
    got = {(r.establishment_id, r.day_of_week, r.order_hour, r.expected_orders, r.history_weeks) for r in out.where("expected_orders > 0").collect()}
    assert got == {(1, "Monday", 9, 1.0, 2), (2, "Monday", 10, 1.0, 1)}
    assert out.count() == 2 * 168


def test_distinct_item_sketch_within_five_percent(spark, tables):
    from salesmart.landed import Landed
    from salesmart.plans.sales import approx_distinct_items_per_cafe

    t = Landed(spark, tables)
    exact = {r.establishment_id: (r.lines, r.approx_distinct_items) for r in approx_distinct_items_per_cafe(t.current_orders(), t.current_lines()).collect()}
    sketch = {r.establishment_id: (r.lines, r.approx_distinct_items) for r in approx_distinct_items_per_cafe(t.current_orders(), t.current_lines(), method="sketch").collect()}
    assert exact.keys() == sketch.keys()
    for cafe, (lines, n) in exact.items():
        assert sketch[cafe][0] == lines
        assert abs(sketch[cafe][1] - n) <= 0.05 * n
