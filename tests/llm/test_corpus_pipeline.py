"""The stages one after the other over tables with nulls, repeated rows and repeated keys."""

import tempfile

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_documents(spark, odd_tables):
    path = f"{odd_tables}/documents.parquet"
    columns, left = spark.read.parquet(path).columns, spark.read.parquet(path).count()
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, spark.read.parquet(path), odd_tables)
        path = tempfile.mkdtemp(prefix="corpus-") + "/stage"
        result.write.parquet(path)
        kept = spark.read.parquet(path)
        if k < 3:
            assert 0 < kept.count() < left
            left = kept.count()
        assert k == 4 or kept.columns == columns
    assert kept.selectExpr("max(start + n_tokens) = sum(n_tokens)").first()[0]


def test_filtering_stages_keep_columns_of_any_name(spark, odd_tables):
    names = ["row", "row_key", "position", "own_id", "mixed_id", "component_id", "kept"]
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet").withColumns({name: F.lit(name) for name in names})
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, odd_tables).select(names).distinct().collect() == [tuple(names)]
