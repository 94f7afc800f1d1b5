"""Split order API responses into order rows and item rows.

A response body counts only when it is exactly one complete JSON document (RFC 8259) that is an
object. The body is parsed once into a VARIANT, as the first of two elements of an array whose second
is a hash of the body. Trailing text and concatenated documents, which a lone parse would silently
accept, end the array early or add elements, and are rejected. Fields are
then read from the variant with a check of their JSON type, so a field of another type is NULL
rather than coerced. All of it runs as built-in expressions on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import ITEM_SCHEMA, ORDER_SCHEMA

# Reasons a successful call is unusable, in the order they are checked.
EMPTY, MALFORMED, NOT_OBJECT, NO_CONTENT = "empty", "malformed", "not_object", "no_content"


def accept_repeated_keys(df: DataFrame) -> DataFrame:
    """``df`` unchanged; its session then parses JSON objects that repeat a key instead of refusing them."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_body(body: Column) -> Column:
    """The body as a VARIANT when it is one complete JSON document, else NULL."""
    seal = F.sha2(body, 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), seal, F.lit('"]')))

    def only_document(parsed: Column) -> Column:
        sealed = F.try_variant_get(parsed, "$[1]", "string") == seal
        return F.when(sealed & (F.array_size(F.try_variant_get(parsed, "$", "array<variant>")) == 2), F.try_variant_get(parsed, "$[0]", "variant"))

    # Spark would parse the text again at each use of the column; as an array's element it is parsed once.
    return F.transform(F.array(wrapped), only_document)[0]


def _is_object(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def _member(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def _is_list(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit(False))


def _typed(v: Column, spark_type: str) -> Column:
    """A scalar member read only when its JSON type matches: text for strings, integers for
    bigint, any number for double."""
    kind = F.schema_of_variant(v)
    if spark_type == "string":
        ok = kind == "STRING"
    elif spark_type == "bigint":
        ok = kind == "BIGINT"
    elif spark_type == "double":
        ok = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    else:
        raise ValueError(f"unsupported field type {spark_type}")
    return F.when(ok, F.try_variant_get(v, "$", spark_type))


def _fields(obj: Column, schema) -> list[Column]:
    return [_typed(_member(obj, f.name), f.dataType.simpleString()).alias(f.name) for f in schema.fields]


def body_status(body: Column) -> Column:
    """Why a body is unusable (``empty``, ``malformed``, ``not_object``, ``no_content``), or NULL
    when it holds an ``order`` object or an ``items`` list (even an empty one)."""
    v = parse_body(body)
    usable = _is_object(_member(v, "order")) | _is_list(_member(v, "items"))
    return (
        F.when(body.isNull() | body.rlike(r"^\s*$"), EMPTY)
        .when(v.isNull(), MALFORMED)
        .when(~_is_object(v), NOT_OBJECT)
        .when(~usable, NO_CONTENT)
    )


def envelope_orders(df: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ("response_id", "requested_at")) -> DataFrame:
    """One row per response whose body is one JSON object holding an ``order`` object: the kept
    response columns followed by the order fields (created_at, establishment_id, id,
    payment_method, total_amount). Absent or mistyped fields are NULL."""
    accept_repeated_keys(df)
    parsed = df.select(*[df[c] for c in keep], _member(parse_body(df[body_col]), "order").alias("_order"))
    parsed = parsed.where(_is_object(F.col("_order")))
    return parsed.select(*keep, *_fields(F.col("_order"), ORDER_SCHEMA))


def envelope_items(
    df: DataFrame,
    body_col: str = "body",
    keep: tuple[str, ...] = ("response_id", "requested_at"),
    index_col: str | None = "item_index",
) -> DataFrame:
    """One row per element of the ``items`` list of each response whose body is one JSON object:
    the kept response columns, the 0-based ``item_index`` and the item fields (id, menu_item_id,
    order_id, quantity, unit_price). An absent, null or empty list gives no rows."""
    accept_repeated_keys(df)
    parsed = df.select(*[df[c] for c in keep], parse_body(df[body_col]).alias("_v"))
    items = F.try_variant_get(_member(F.col("_v"), "items"), "$", "array<variant>")
    parsed = parsed.select(*keep, F.when(_is_object(F.col("_v")), items).alias("_items"))
    exploded = parsed.select(*keep, F.posexplode("_items").alias("_pos", "_item"))
    index = [F.col("_pos").cast("int").alias(index_col)] if index_col else []
    return exploded.select(*keep, *index, *_fields(F.col("_item"), ITEM_SCHEMA))
