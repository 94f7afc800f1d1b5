"""Column rules on hand-built rows, including the awkward values the raw exports carry."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.functions import casts, measures, ranges, rules, text
from salesmart.plans import catalog


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "legacy"])
def ansi_mode(request, spark):
    """Every rule gives the same result whatever the session's ANSI setting."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _rows(df):
    return [tuple(r) for r in df.collect()]


SEATS = [
    # seats in, wifi, sockets -> seats out, min, max, avg, type
    ("0 - 10", "1", "1", "0-10", 0, 10, 5, "Coffee Stand / To Go"),
    ("9-10", "1", "1", "9-10", 9, 10, 9, "Coffee Stand / To Go"),
    ("10", "1", "1", "10", 10, 10, 10, "Standard Cafe"),
    ("35-46", "1", "1", "35-46", 35, 46, 40, "Standard Cafe"),
    ("40-50", "1", "1", "40-50", 40, 50, 45, "Co-working Friendly"),
    ("50+", "0", "1", "50-50", 50, 50, 50, "Large Cafe"),
    ("50+", None, "1", "50-50", 50, 50, 50, "Large Cafe"),
    ("60+", "1", "1", "60-50", 60, 50, 55, "Co-working Friendly"),
    ("10+", "1", "1", "10-50", 10, 50, 30, "Standard Cafe"),
    ("20-30 ", "1", "1", "20-30 ", 20, 20, 20, "Standard Cafe"),
    (" 20-30", "1", "1", " 20-30", None, 30, None, "Standard Cafe"),
    ("unknown", "1", "1", "unknown", None, None, None, "Standard Cafe"),
    ("15–25", "1", "1", "15–25", 15, 15, 15, "Standard Cafe"),
    (None, "1", "1", None, None, None, None, "Standard Cafe"),
]


def test_seat_ranges_and_establishment_type(spark):
    raw = spark.createDataFrame(
        [(str(i), str(i), "n", None, None, "loc", s[2], "1", s[1], "0", s[0]) for i, s in enumerate(SEATS)],
        "_c0 string, id string, name string, map_url string, img_url string, location string, has_sockets string, "
        "has_toilet string, has_wifi string, can_take_calls string, seats string",
    )
    out = catalog.cafes_table(raw).orderBy(F.col("_c0").cast("int"))
    got = [(r.seats, r.min_seats, r.max_seats, r.avg_seats, r.establishment_type) for r in out.collect()]
    assert got == [s[3:] for s in SEATS]


def test_open_range_cap_is_a_parameter(spark):
    df = spark.createDataFrame([("60+",)], "seats string")
    out = ranges.parse_range(df, "seats", open_max=100).first()
    assert (out.seats, out.min_seats, out.max_seats, out.avg_seats) == ("60-100", 60, 100, 80)


def test_margins_and_price_band(spark):
    rows = [("9.99", "3"), ("10", "12"), ("20", "5"), ("20.01", None), ("0", "1"), (None, "1"), ("3,5", "1"), (" 7.5 ", "2.5"), ("6.5", "2.1"), ("NaN", "1")]
    df = spark.createDataFrame(rows, "price string, cost string")
    df = casts.cast_doubles(df, ["price", "cost"])
    out = df.select(
        measures.gross_margin(F.col("price"), F.col("cost")),
        measures.margin_percentage(F.col("price"), F.col("cost")),
        rules.price_category(F.col("price")),
    )
    assert _rows(out) == [
        (6.99, 69.97, "Budget"),
        (-2.0, -20.0, "Standard"),
        (15.0, 75.0, "Standard"),
        (None, None, "Premium"),
        (-1.0, None, "Budget"),
        (None, None, "Premium"),
        (None, None, "Premium"),
        (5.0, 66.67, "Budget"),
        (4.4, 67.69, "Budget"),
        (None, None, "Premium"),
    ]


def test_strict_mode_raises_on_bad_values(spark):
    df = spark.createDataFrame([("3,5",)], "price string")
    with pytest.raises(Exception):
        casts.cast_doubles(df, ["price"], strict=True).collect()


def test_day_periods(spark):
    hours = [0, 5, None, 6, 11, 12, 14, 15, 18, 19, 23]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r[0] for r in df.select(rules.day_period(F.col("h"))).collect()]
    assert got == ["Fora do horário"] * 3 + ["Manhã"] * 2 + ["Almoço"] * 2 + ["Tarde"] * 2 + ["Noite"] * 2


def test_timestamps(spark):
    texts = [
        "2024-02-16 07:15",
        " 2024-02-16 07:15:09 ",
        "2024-02-16",
        "2030-03-04T05:06:07-03:00",
        "2030-03-04T05:06Z",
        "2030-03-04 05:06 UTC",
        "2024-1-5 7:05",
        "16/02/2024 07:15",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(casts.to_timestamp(F.col("t"))).collect()]
    assert got == [
        dt.datetime(2024, 2, 16, 7, 15),
        dt.datetime(2024, 2, 16, 7, 15, 9),
        dt.datetime(2024, 2, 16),
        dt.datetime(2030, 3, 4, 8, 6, 7),
        dt.datetime(2030, 3, 4, 5, 6),
        dt.datetime(2030, 3, 4, 5, 6),
        dt.datetime(2024, 1, 5, 7, 5),
        None,
        None,
        None,
    ]


def test_orders_table_example(spark):
    df = spark.createDataFrame([("2024-02-16 07:15", 1, 2, " credit ", 27.0)], "created_at string, establishment_id bigint, id bigint, payment_method string, total_amount double")
    r = catalog.orders_table(df).first()
    assert (r.order_date, r.order_hour, r.day_of_week, r.month_name, r.day_period, r.payment_method) == (
        "2024-02-16", 7, "Friday", "February", "Manhã", "credit"
    )


def test_booleans(spark):
    texts = ["1", " t", "Y", "yes ", "TRUE", "0", "f", "n", "No", "false", "2", "on", "1.0", "", None, "sim"]
    df = spark.createDataFrame([(t,) for t in texts], "flag string")
    got = [r[0] for r in casts.cast_booleans(df, ["flag", "absent"]).collect()]
    assert got == [True] * 5 + [False] * 5 + [None] * 6


def test_trim_only_spaces_and_idempotent(spark):
    df = spark.createDataFrame([("  a b  ",), ("\ta\t",), (" a ",), ("   ",), (None,)], "name string")
    once = text.trim_columns(df, ["name", "Name", "nickname"])
    twice = text.trim_columns(once, ["name"])
    assert [r[0] for r in once.collect()] == ["a b", "\ta\t", " a ", "", None]
    assert _rows(once) == _rows(twice)


def test_line_totals(spark):
    df = spark.createDataFrame([(1, 1.005), (-2, 4.5), (0, 6.0), (None, 1.0), (3, None), (3, 9.0)], "q bigint, p double")
    got = [r[0] for r in df.select(measures.line_total(F.col("q"), F.col("p"))).collect()]
    assert got == [1.01, -9.0, 0.0, None, None, 27.0]


def test_project_columns_keeps_rows_and_order(spark):
    df = spark.createDataFrame([("1", "a", "2"), ("1", "a", "2")], "id string, name string, price string")
    out = text.project_columns(df, ["price", "name", "id"])
    assert out.columns == ["price", "name", "id"] and out.count() == 2


def test_incomplete_order_times_are_null(spark):
    from pyspark.sql import functions as F

    from salesmart.functions.casts import to_timestamp

    texts = ["07:15", "12345", "2024-02-16 7", "T07:15", "2024-02-16 07:15", " 2024-02-16T07:15:30-03:00 ", "\t2024-02-16 07:15\r\n"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(to_timestamp(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in found] == [False] * 4 + [True] * 3


def test_basket_stats_of_a_cafe_whose_orders_have_no_lines(spark):
    from salesmart.plans.sales import basket_stats_per_cafe

    orders = spark.createDataFrame([(1, 7, 5.0), (2, 8, 3.0)], "id bigint, establishment_id bigint, total_amount double")
    lines = spark.createDataFrame([(1, 2), (1, 3)], "order_id bigint, quantity bigint")
    found = {r.establishment_id: tuple(r)[1:] for r in basket_stats_per_cafe(orders, lines).collect()}
    assert found == {7: (1, 1, 2.0, 5.0, 5.0), 8: (1, 0, None, None, 3.0)}


def test_item_profit_worked_out_by_hand(spark):
    from salesmart.plans.sales import item_gross_profit

    lines = spark.createDataFrame([(3, 2, 4.5), (3, 1, 4.0), (9, 1, 1.0)], "menu_item_id bigint, quantity bigint, unit_price double")
    menu = spark.createDataFrame([("3", 4.5, 1.25)], "id string, price double, cost double")
    assert [tuple(r) for r in item_gross_profit(lines, menu).collect()] == [(3, 13.0, 3.75, 9.25)]


def test_missing_values_get_their_own_label_on_request(spark):
    from salesmart.functions.rules import day_period, price_category
    from salesmart.plans.labels import label_counts

    df = spark.createDataFrame([(None, None), (5.0, 3), (25.0, 9)], "price double, hour int")
    prices = label_counts(df, "price", price_category(F.col("price")), price_category(F.col("price"), null_label="Unknown"))
    assert {tuple(r) for r in prices.collect()} == {("price", "Budget", 1, 1), ("price", "Premium", 2, 1), ("price", "Unknown", 0, 1)}
    assert [r[0] for r in df.select(day_period(F.col("hour"), null_label="Unknown")).collect()] == ["Unknown", "Fora do horário", "Manhã"]


def test_strict_publication_keeps_the_earlier_table(spark, tmp_path):
    from salesmart.jobs.catalogue import RefusedValues, publish_cafes, refused_cafe_values
    from salesmart.schemas import CAFE_COLUMNS

    def cafes(*changes):  # catalogue rows made up for the test
        fields = {c: "1" for c in CAFE_COLUMNS} | {"seats": "60+", "has_wifi": None}
        return spark.createDataFrame([tuple((fields | change)[c] for c in CAFE_COLUMNS) for change in changes], ", ".join(f"{c} string" for c in CAFE_COLUMNS))

    path = str(tmp_path / "cafes")
    publish_cafes(cafes({"id": "7"}), path)
    bad = cafes({"id": "8", "seats": " 20-30", "has_wifi": "on"}, {"id": "9", "seats": "1-99999999999"}, {"id": "10", "seats": ""})
    with pytest.raises(RefusedValues):
        publish_cafes(bad, path)
    assert [r.id for r in spark.read.parquet(path).collect()] == ["7"]
    got = {(r.id, r.column_name, r.value) for r in refused_cafe_values(bad).collect()}
    assert got == {("8", "seats", " 20-30"), ("8", "has_wifi", "on"), ("9", "seats", "1-99999999999"), ("10", "seats", "")}
