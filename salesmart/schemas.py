"""Declared schemas of the order API payloads and of the landed tables."""

from pyspark.sql import types as T

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("establishment_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("menu_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

API_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

CAFE_COLUMNS = [
    "_c0", "id", "name", "map_url", "img_url", "location",
    "has_sockets", "has_toilet", "has_wifi", "can_take_calls", "seats",
]
MENU_ITEM_COLUMNS = [
    "id", "establishment_id", "name", "category", "price", "cost",
    "is_available", "is_vegan", "is_gluten_free", "created_at",
]
ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]
ITEM_COLUMNS = [f.name for f in ITEM_SCHEMA.fields]

# Amenity flags of the café catalogue and the dietary flags of the menu.
CAFE_FLAGS = ["has_sockets", "has_toilet", "has_wifi", "can_take_calls"]
