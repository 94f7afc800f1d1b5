"""Writers and jobs: round trips, repeat behaviour and failure safety."""

import datetime as dt
import itertools
import uuid

import pytest
from pyspark.sql import functions as F
from salesmart.schemas import API_RESPONSE_SCHEMA
from salesmart.sinks import  land_json, parquet_keyed_append, parquet_overwrite

_ids = itertools.count()

# API responses made up for the test: multi-line and Unicode bodies, nulls, microsecond times.
RESPONSES = [
    (1, "https://api.example.com/a", dt.datetime(2024, 1, 1, 6, 57, 44, 123456), 200, '{\n  "order": {"id": 1, "payment_method": "crédito"}\n}', None),
    (2, "https://api.example.com/b", dt.datetime(2024, 1, 1, 7, 0, 0), None, None, "timeout after 10s"),
    (3, "https://api.example.com/a", dt.datetime(2024, 1, 2, 0, 0, 1, 5), 502, '<html>"bad" gateway</html>', "HTTP 502"),
]


def _responses(spark):
    return spark.createDataFrame(RESPONSES, API_RESPONSE_SCHEMA)


def test_land_json_round_trip_append_and_replace(spark, tmp_path):
    folder = str(tmp_path / "landing")
    df = _responses(spark)
    land_json(df, folder)
    back = spark.read.schema(API_RESPONSE_SCHEMA).json(folder)
    assert sorted(back.collect()) == sorted(df.collect())
    land_json(df, folder)
    assert spark.read.schema(API_RESPONSE_SCHEMA).json(folder).count() == 2 * len(RESPONSES)
    land_json(df, folder, mode="overwrite")
    assert spark.read.schema(API_RESPONSE_SCHEMA).json(folder).count() == len(RESPONSES)


def test_parquet_overwrite_replaces(spark, tmp_path):
    folder = str(tmp_path / "t")
    parquet_overwrite(spark.range(5), folder)
    parquet_overwrite(spark.range(3), folder)
    assert sorted(r.id for r in spark.read.parquet(folder).collect()) == [0, 1, 2]


def test_keyed_parquet_append_is_idempotent_and_keeps_last(spark, tmp_path):
    folder = str(tmp_path / "fact")
    rows = spark.createDataFrame([(1, "a", 0), (1, "b", 1), (2, "c", 2), (None, "d", 3)], "id bigint, v string, seq int")
    assert parquet_keyed_append(rows, folder, "id", F.col("seq")) == 2
    assert parquet_keyed_append(rows, folder, "id", F.col("seq")) == 0
    assert sorted((r.id, r.v) for r in spark.read.parquet(folder).collect()) == [(1, "b"), (2, "c")]
