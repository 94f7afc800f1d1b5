"""Ready-to-run corpus reports: each reads the tables under ``tables_dir`` and returns the result
of one operator over all their rows."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.chat_format import format_conversations, read_conversations
from salesmart.llm.conversation_trie import conversation_trie
from salesmart.llm.decontamination import find_contamination
from salesmart.llm.jaccard_join import near_duplicate_groups
from salesmart.llm.mixing import mix_sources
from salesmart.llm.periodic_runs import collapse_periodic_runs
from salesmart.llm.personal_data import find_personal_data
from salesmart.llm.quality_rules import judge_quality
from salesmart.llm.secret_scan import scan_secrets
from salesmart.llm.substring_dedup import remove_repeated_passages
from salesmart.llm.token_files import read_token_files, write_token_files
from salesmart.llm.toxicity import score_toxicity
from salesmart.llm.web_archive import normalise_archives, read_pages, write_archives

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read them back and return their place, number and checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokens = read_token_files(write_token_files(_table(spark, tables_dir, "documents"), tokenizer))
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, give every record its own gzip member and read the records back."""
    return read_pages(normalise_archives(write_archives(_table(spark, tables_dir, "pages"))))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document in passages of 13 words that an earlier document holds, and what stays."""
    kept = remove_repeated_passages(_table(spark, tables_dir, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2 and 1 takes, and when."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), max_repeats=3)
    first = F.get("positions", F.lit(0)).alias("first_position")
    return mixed.select("doc_id", "size", "source_size", "target", "taken", first).orderBy("first_position", "doc_id")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, percent=90)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of what the formatted text of each conversation gives back, in all and under the loss."""
    read = read_conversations(format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid",
    )


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _spans(found: DataFrame, base: list[str]) -> DataFrame:
    """Number of spans of each base kind, a digest of these spans, and all spans as text."""
    of = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    known = of(*base)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document."""
    return _spans(scan_secrets(_table(spark, tables_dir, "documents")), ["assign", "access", "hex"])


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document."""
    return _spans(find_personal_data(_table(spark, tables_dir, "documents")), ["email", "ip", "card", "phone"])


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return judge_quality(_table(spark, tables_dir, "documents"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labels. The others are held
    out, so that the scores of their documents can be compared with them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of 24 words or more that repeat with a period in each document: their number, the one with the
    most periods, and digests of all runs and of the text that is left when each keeps one period."""
    found = collapse_periodic_runs(docs, shortest=24)
    more = lambda a, b: b.length * a.period > a.length * b.period  # exact, and the first of equal ones stays
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(more(a, b), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = found.withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Tree of the openings that conversations share."""
    return conversation_trie(turns, conversations)
