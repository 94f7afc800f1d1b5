"""Passages of benchmark items in documents.

A passage that is similar enough holds a least number of its item's shingles. So it holds one of any
set of shingles that leaves out fewer than that, and an item's rarest ones tell which documents to
look at. There, all places with shingles of that item show where so many lie close enough together.
Only those windows are compared, exactly, by their shingles. No similar passage is lost on the way.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.word_columns import shingle_hashes, words_of
from salesmart.workspace import materialise

SHINGLE = 5
#: The benchmark is sent to every task while it has at most so many shingles (16 bytes each), and joined by shuffling beyond.
SENT_SHINGLES = 2_000_000
#: Guards comparisons with a share of a sum against rounding.
ROUNDING = 1e-9


def _items(benchmark: DataFrame, similarity: float) -> DataFrame:
    """Items with their number of shingles in order (length), their distinct shingles grouped by how
    many items hold them, rarest first, and the least number of them in a similar passage."""
    items = benchmark.select("item_id", words_of(F.lower("text")).alias("words")).where(F.size("words") >= SHINGLE)
    items = items.select("item_id", (F.size("words") - SHINGLE + 1).alias("length"), F.explode(F.array_distinct(shingle_hashes("words", SHINGLE))).alias("hash"))
    holders = items.groupBy("hash").agg(F.count("*").alias("holders"))
    groups = items.join(holders, "hash").groupBy("item_id", "length", "holders").agg(F.collect_set("hash").alias("hashes"))
    items = groups.groupBy("item_id", "length").agg(F.sort_array(F.collect_list(F.struct("holders", "hashes"))).alias("groups"))
    items = items.withColumn("weight", F.aggregate("groups", F.lit(0.0), lambda a, g: a + F.size(g.hashes) / g.holders))
    begin = F.struct((similarity * F.col("weight") - ROUNDING).alias("left"), F.lit(0).alias("taken"))
    taken = lambda a, g: F.least(F.size(g.hashes), F.greatest(F.ceil(a.left * g.holders), F.lit(0)).cast("int"))
    step = lambda a, g: F.struct((a.left - taken(a, g) / g.holders).alias("left"), (a.taken + taken(a, g)).alias("taken"))
    items = items.select("*", F.flatten("groups.hashes").alias("hashes"), F.aggregate("groups", begin, step, lambda a: a.taken).alias("by_weight"))
    return items.withColumn("least", F.least("by_weight", F.ceil(similarity * F.size("hashes") - ROUNDING).cast("int"))).drop("by_weight")


def _starts(places: str) -> Column:
    """Where windows with enough shingles of the item begin: at the start of a run of them or a few
    words before, and inside a run after a shingle that the window holds again."""
    near = lambda at, start: F.coalesce(at < start + F.col("length"), F.lit(False))
    before = lambda k: F.get(places, k - 1)
    begins = F.filter(places, lambda p, k: near(F.get(places, k + F.col("least") - 1).at, p.at) & (
        (k == 0) | (p.at - before(k).at > 1) | near(before(k).again, p.at)))
    return F.array_distinct(F.flatten(F.transform(begins, lambda p: F.sequence(F.greatest(p.at - SHINGLE, F.lit(0)), p.at))))


def find_contamination(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document and benchmark item whose passage it holds: doc_id, item_id, similarity
    and start_word of the most similar window.

    Compares lower-cased texts of ``docs`` (doc_id, text) and ``benchmark`` (item_id, text) by
    shingles of five words. Similarity is the weight of the shingles common to window and item over
    the weight of all their shingles. It is taken twice and the higher one counts: with equal
    weights, so that near copies of a text in several items are found, and with shingles of the item
    weighing one over the number of items with them, so that common phrases matter less. Null and
    empty texts match nothing, nor do items under five words. Documents without an id are ignored, and
    those with equal ids give one result. Every text of the benchmark is looked for: of several
    texts with one item_id the most similar counts, and items without an id are found as null.
    """
    benchmark = benchmark.select("item_id", F.lower("text").alias("text")).distinct().withColumn("item", F.xxhash64("item_id", "text"))
    items = materialise(_items(benchmark.select(F.col("item").alias("item_id"), "text"), similarity))
    sent = F.broadcast if (items.agg(F.sum(F.size("hashes"))).first()[0] or 0) <= SENT_SHINGLES else lambda rows: rows
    text = ["doc_id", "version"]  # rows with equal ids can have different texts
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    hashed = texts.select(*text, words_of(F.lower("text")).alias("words")).select(*text, shingle_hashes("words", SHINGLE).alias("hashes"))
    held = items.select("item_id", F.explode("hashes").alias("hash"))
    # The outer form spares a filter on the array's size, for which Spark would build the array twice.
    touched = materialise(hashed.select(*text, F.posexplode_outer("hashes").alias("at", "hash")).join(sent(held.select("hash").distinct()), "hash", "left_semi"))
    rarest = items.select("item_id", F.explode(F.slice("hashes", F.lit(1), F.size("hashes") - F.col("least") + 1)).alias("hash"))
    pairs = touched.join(sent(rarest), "hash").select(*text, "item_id").distinct()
    places = touched.distinct().join(pairs, text).join(sent(held), ["item_id", "hash"])
    places = places.withColumn("again", F.lead("at").over(Window.partitionBy(*text, "item_id", "hash").orderBy("at")))
    places = places.groupBy(*text, "item_id").agg(F.sort_array(F.collect_list(F.struct("at", "again"))).alias("places"))
    starts = places.join(sent(items.select("item_id", "length", "least")), "item_id").select(*text, "item_id", "length", _starts("places").alias("starts"))
    starts = materialise(starts.where(F.size("starts") > 0))
    windows = texts.join(starts, text).select("doc_id", "item_id", "length", "starts", words_of(F.lower("text")).alias("words"))
    windows = windows.select("doc_id", "item_id", "length", "starts", shingle_hashes("words", SHINGLE).alias("hashes"))
    windows = windows.select("doc_id", "item_id", "length", "hashes", F.explode("starts").alias("start_word"))
    windows = windows.select("doc_id", "item_id", "start_word", F.array_distinct(F.slice("hashes", F.col("start_word") + 1, F.col("length"))).alias("window"))
    compared = windows.join(sent(items.select("item_id", "groups", "hashes", "weight")), "item_id")
    common = F.transform("groups", lambda g: F.struct(g.holders.alias("holders"), F.size(F.array_intersect("window", g.hashes)).alias("count")))
    compared = compared.select("doc_id", "item_id", "start_word", "weight", "hashes", F.size("window").alias("size"), common.alias("common"))
    count = F.aggregate("common", F.lit(0), lambda a, c: a + c["count"])
    weight = F.aggregate("common", F.lit(0.0), lambda a, c: a + c["count"] / c.holders)
    alike = F.greatest(count / (F.size("hashes") + F.col("size") - count), weight / (F.col("weight") + F.col("size") - count))
    found = compared.select("doc_id", "item_id", "start_word", alike.alias("similarity")).where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("back")))
    found = found.withColumnRenamed("item_id", "item").join(benchmark.select("item", "item_id"), "item")
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start_word"))
