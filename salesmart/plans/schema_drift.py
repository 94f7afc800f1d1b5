"""Fields and JSON types found in the bodies of the order API, whatever they are named."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
FOUND = "path string, json_type string, value_count long, responses long, first_seen timestamp, last_seen timestamp"


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def body_fields(body: str | None) -> dict[tuple[str, str], int]:
    """How often each path and type occurs in a body; none if it isn't exactly one JSON value."""
    try:
        values = [("$", json.loads(body or "", parse_constant=_refuse))]
    except (ValueError, RecursionError):
        return {}
    found: dict[tuple[str, str], int] = {}
    while values:
        path, value = values.pop()
        key = (path, TYPES[type(value)])
        found[key] = found.get(key, 0) + 1
        if isinstance(value, dict):
            values += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            values += [(f"{path}[]", element) for element in value]
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums: dict[tuple[str, str], list] = {}
        for body, at in zip(batch["body"].to_pylist(), batch["requested_at"].cast(pa.int64()).to_pylist()):
            for key, count in body_fields(body).items():
                known = sums.setdefault(key, [0, 0, at, at])
                known[:] = known[0] + count, known[1] + 1, min(known[2], at), max(known[3], at)
        columns = list(zip(*[(*key, *counts) for key, counts in sums.items()])) or [[]] * 6
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), *[pa.timestamp("us", "UTC")] * 2]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [field.split()[0] for field in FOUND.split(", ")])


def api_schema_drift(responses: DataFrame) -> DataFrame:
    """Every path and JSON type in successful bodies: how many values and responses hold it, and when it was
    first and last seen. Each task sums up what it reads, so only the few paths are shuffled.

    ``$`` is the body, ``.name`` a member and ``[]`` any element of a list. Numbers with a point or exponent
    are ``decimal``. Of a repeated key the last value counts. Bodies that aren't one JSON value are left out."""
    found = responses.where("status = 200 and body is not null").select("requested_at", "body").mapInArrow(_count_fields, FOUND)
    return found.groupBy("path", "json_type").agg(
        F.sum("value_count").alias("value_count"), F.sum("responses").alias("responses"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
