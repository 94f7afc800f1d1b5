"""Tables that are merged or looked up by key: what a small change reads, writes and survives."""

import os

import pytest
from pyspark.sql import functions as F
from salesmart.sinks import files, parts

COLUMNS = ["id", "amount"]


def stored_files(path):
    found = [os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
    return {name: os.stat(name).st_mtime_ns for name in found}


def rows(table):
    return sorted(tuple(r) for r in table.select("id", "amount", "origin").collect())


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "orders")
    parts.write_in_parts(spark.range(5000).select("id", F.lit(1.0).alias("amount"), F.lit("batch").alias("origin")), path, "id")
    return path


def test_a_small_batch_reads_few_row_groups(spark, tmp_path):
    path = str(tmp_path / "fact")
    for start in range(20):  # each file spans nearly the whole range of keys
        files.parquet_keyed_append(spark.range(start, 100_000, 20), path, "id")
    with files.lists_reach_the_scan(spark):
        found = spark.read.parquet(path).where(F.col("id").isin(5, 99_985, 200_001))
        assert found.count() == 2
        plan = found._jdf.queryExecution().executedPlan()
        found.collect()
        scanned = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert 0 < scanned < 30_000
    assert files.parquet_keyed_append(spark.createDataFrame([(5,), (100_001,), (100_001,)], "id bigint"), path, "id") == 1
    assert files.parquet_keyed_append(spark.range(90_000, 103_000), path, "id") == 2999
    assert spark.read.parquet(path).agg(F.count("id"), F.countDistinct("id")).first() == (103_000, 103_000)
