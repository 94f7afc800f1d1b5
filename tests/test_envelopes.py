"""Splitting API response bodies into orders and items."""

from pyspark.sql import functions as F

from salesmart.sources import envelopes

# Response bodies made up for the test: good envelopes and the broken shapes the API sends.
BODIES = [
    (1, '{"order": {"created_at": "2024-01-01 08:05", "establishment_id": 7, "id": 11, "payment_method": " pix", "total_amount": 6}, "items": [{"id": 21, "menu_item_id": 3, "order_id": 11, "quantity": 1, "unit_price": 6}]}'),
    (2, '{"items": [{"id": 22, "unit_price": 4.5}, {"id": "x", "quantity": 2.5}], "order": {"id": 12}}'),
    (3, "{}"),
    (4, "[]"),
    (5, "null"),
    (6, ""),
    (7, "   "),
    (8, '{"order": {"id": 13}, "items": [{"id": 23'),
    (9, '{"order": {"id": 14}} trailing'),
    (10, "<html>502 Bad Gateway</html>"),
    (11, '{"order": null, "items": null}'),
    (12, '{"items": []}'),
    (13, '{"order": 5}'),
    (14, None),
    (15, '{"Order": {"id": 15}}'),
    (16, '{\n  "order": {\n    "id": 16\n  },\n  "items": null\n}'),
]


def _df(spark):
    return spark.createDataFrame(BODIES, "response_id bigint, body string").withColumn("requested_at", F.current_timestamp())


def test_orders(spark):
    rows = envelopes.envelope_orders(_df(spark)).orderBy("response_id").collect()
    assert [(r.response_id, r.id) for r in rows] == [(1, 11), (2, 12), (16, 16)]
    first = rows[0]
    assert (first.created_at, first.establishment_id, first.payment_method, first.total_amount) == ("2024-01-01 08:05", 7, " pix", 6.0)


def test_items(spark):
    rows = envelopes.envelope_items(_df(spark)).orderBy("response_id", "item_index").collect()
    assert [(r.response_id, r.item_index, r.id, r.quantity, r.unit_price) for r in rows] == [
        (1, 0, 21, 1, 6.0),
        (2, 0, 22, None, 4.5),
        (2, 1, None, None, None),
    ]


def test_unusable_reasons(spark):
    df = _df(spark).select("response_id", envelopes.body_status(F.col("body")).alias("reason"))
    got = {r.response_id: r.reason for r in df.collect()}
    assert got == {
        1: None, 2: None, 3: "no_content", 4: "not_object", 5: "not_object", 6: "empty", 7: "empty",
        8: "malformed", 9: "malformed", 10: "malformed", 11: "no_content", 12: None, 13: "no_content",
        14: "empty", 15: "no_content", 16: None,
    }


def test_text_after_the_object_is_malformed(spark):
    from pyspark.sql import functions as F

    from salesmart.sources.envelopes import body_status

    bodies = ['{"items": []}', '{"items": []}]', '{"items": []}] trailing', '{"items": []}, {}', '{"items": []} {}', '{"items": []}],["x"']
    found = spark.createDataFrame([(b,) for b in bodies], "body string").select(body_status(F.col("body"))).collect()
    assert [r[0] for r in found] == [None, *["malformed"] * 5]


def test_last_value_of_a_repeated_key_counts(spark):
    body = '{"order": {"id": 1}, "order": {"id": 2, "id": 3}, "items": [{"id": 4, "id": 5}]}'
    df = spark.createDataFrame([(1, body)], "response_id bigint, body string").withColumn("requested_at", F.current_timestamp())
    assert [r.id for r in envelopes.envelope_orders(df).collect()] == [3]
    assert [r.id for r in envelopes.envelope_items(df).collect()] == [5]


def test_a_body_is_parsed_once(spark):
    from salesmart.sources.envelopes import parse_body

    bodies = spark.createDataFrame([('{"order": {}}',), ('{} {}',), (None,)], "body string")
    parsed = bodies.select(F.to_json(parse_body(F.col("body"))).alias("body"))
    assert [r.body for r in parsed.collect()] == ['{"order":{}}', None, None]
    assert parsed._jdf.queryExecution().analyzed().toString().count("parse_json(") == 1
