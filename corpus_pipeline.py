"""Preparation of a training corpus in five stages: drop poor texts, keep one of each group of near
duplicates, drop documents with benchmark passages, mix the sources and write token ids.

Each stage takes the documents that the one before kept, stored as Parquet. Filtering stages judge a
row by its contents, so rows with null, equal or clashing ids are told apart; rows equal in every
way stay or go together.
"""

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontamination import find_contamination
from salesmart.llm.jaccard_join import near_duplicate_groups
from salesmart.llm.mixing import mix_sources, training_order
from salesmart.llm.quality_rules import judge_quality
from salesmart.llm.token_files import read_token_files, write_token_files
from salesmart.workspace import new_folder

TOKENIZER = "word_bpe_49k.json"


def _keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each row of ``docs`` as (row, doc_id), with an id made from its contents, and ``docs`` with these ids."""
    key = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("doc_id", "source", "lang", "text")])
    return docs.select(F.struct("*").alias("row"), key.alias("doc_id")), docs.withColumn("doc_id", key)


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose id isn't a doc_id of ``dropped``."""
    return keyed.join(dropped.select("doc_id"), "doc_id", "left_anti").select("row.*")


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    keyed, rows = _keyed(docs)
    return _without(keyed, judge_quality(rows).where("not kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles. Of rows that are
    equal in every way one stays."""
    keyed, rows = _keyed(docs)
    groups = near_duplicate_groups(rows, shingle_words=5, percent=80)
    return _without(keyed.dropDuplicates(["doc_id"]), groups.where("doc_id <> component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no passage of a benchmark item."""
    keyed, rows = _keyed(docs)
    return _without(keyed, find_contamination(rows, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in training order, each as often as its source's weight asks for."""
    keyed, rows = _keyed(docs)
    mixed = mix_sources(rows).dropDuplicates(["doc_id"])
    return training_order(keyed, mixed).select("row.*")


def _stored_order(docs: DataFrame) -> list[Column] | None:
    """The order in which ``docs`` was written, if it is read from files."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return None
    return [F.col("_metadata.file_path"), F.col("_metadata.row_index")]


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files in the stored order of the documents; returns what they hold per document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return read_token_files(write_token_files(docs, tokenizer, order=_stored_order(docs))).drop("ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``; returns the last one's result."""
    path = f"{tables_dir}/documents.parquet"
    for k, (_, stage) in enumerate(STAGES):
        result = stage(spark, spark.read.parquet(path), tables_dir)
        path = new_folder(spark, f"stage-{k + 1}")
        result.write.parquet(path)
    return spark.read.parquet(path)
