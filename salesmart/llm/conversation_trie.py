"""Prefix tree of conversations: which openings they share, how often, and what sharing saves.

A node is a distinct sequence of first turns. Sums over subtrees are taken band by band. Within a band
of HEIGHT depths each node adds its values to its ancestors in that band only. The first nodes of the
bands form a smaller tree, whose sums are found in the same way, and each completed sum then passes
to the band above. So a node is copied at most HEIGHT times at each level, and the number of levels
grows with the logarithm of the longest conversation.

Long conversations are numbered in pieces, and a node's conversations are never gathered: they are
counted before shuffling, and listed in chunks that pass through a running digest.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.workspace import materialise

#: Depths of a band.
HEIGHT = 16
#: Turn numbers in a piece of a conversation that one task puts in order.
PIECE = 4096
#: Range of conversation ids that are listed together.
LISTED = 1024
#: Nodes with more than one in so many of all nodes as children are sent to every task; there are fewer than that.
SENT_PARENTS = 100_000
NODE = ["depth", "key"]
SUMS = ["n_leaves", "saved_tokens"]


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their depth (from 1) in place of their number, and their contents as a hash."""
    contents = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce(F.floor(F.col("turn") / PIECE), F.lit(-(2**62))).alias("piece"),
        contents.alias("contents"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = turns.groupBy("conv_id", "piece").agg(F.count("*").alias("size")).withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("conv_id", "piece").orderBy(F.col("turn").asc_nulls_first(), "contents", "chars"))
    numbered = turns.withColumn("place", place).join(pieces, ["conv_id", "piece"])
    return numbered.select("conv_id", (F.col("before") + F.col("place")).alias("depth"), "contents", "chars")


def _band() -> Column:
    return F.floor(F.col("depth") / HEIGHT)


def _paths(steps: DataFrame) -> DataFrame:
    """``steps`` (conv_id, depth, key) with path, the keys from the start of the band to this one."""
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return steps.withColumn("band", _band()).withColumn("path", F.collect_list("key").over(so_far)).drop("band")


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, the root included: conv_id, depth, key and parent (hashes of the
    turns up to this one and the one before), path and chars."""
    tops = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("mark"), F.lit(0).cast("long").alias("chars"))
    marks = _numbered(turns).select("conv_id", "depth", F.xxhash64("depth", "contents").alias("mark"), "chars").unionByName(tops).withColumn("band", _band())
    earlier = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = marks.groupBy("conv_id", "band").agg(F.bit_xor("mark").alias("marks"))
    bands = bands.select("conv_id", "band", F.coalesce(F.bit_xor("marks").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = marks.withColumn("inside", F.bit_xor("mark").over(so_far)).join(bands, ["conv_id", "band"])
    key = F.col("inside").bitwiseXOR(F.col("before"))
    return _paths(keyed.select("conv_id", "depth", key.alias("key"), key.bitwiseXOR(F.col("mark")).alias("parent"), "chars"))


def _within_bands(nodes: DataFrame) -> DataFrame:
    """Sums of SUMS over each node's descendants in its own band, itself included."""
    above = nodes.select((F.col("depth") - F.size("path") + 1).alias("top"), *SUMS, F.posexplode("path").alias("step", "key"))
    return above.groupBy((F.col("top") + F.col("step")).alias("depth"), "key").agg(*[F.sum(name).alias(name) for name in SUMS])


def _subtree_sums(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sums of SUMS over the whole subtree of each of ``nodes`` (depth, key, parent, path and SUMS)."""
    sums = _within_bands(nodes)
    if (nodes.agg(F.max("depth")).first()[0] or 0) < HEIGHT:
        return sums
    sums = materialise(sums)
    first, last = F.col("depth") % HEIGHT == 0, F.col("depth") % HEIGHT == HEIGHT - 1
    above = steps.where(last).select("conv_id", ((F.col("depth") + 1) / HEIGHT).cast("long").alias("depth"), F.get("path", F.lit(0)).alias("parent"))
    tops = steps.where(first).select("conv_id", (F.col("depth") / HEIGHT).cast("long").alias("depth"), "key")
    tops = materialise(_paths(tops.join(above, ["conv_id", "depth"], "left")))
    top_sums = sums.where(first).withColumn("depth", (F.col("depth") / HEIGHT).cast("long"))
    top_nodes = tops.groupBy(*NODE).agg(F.any_value("parent").alias("parent"), F.any_value("path").alias("path")).join(top_sums, NODE)
    complete = _subtree_sums(tops, materialise(top_nodes)).where("depth > 0").withColumn("depth", F.col("depth") * HEIGHT)
    passed = complete.join(nodes.select(*NODE, "parent"), NODE).groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("key"))
    passed = passed.agg(*[F.sum(name).alias(name) for name in SUMS]).join(nodes.select(*NODE, "path"), NODE)
    return sums.unionByName(_within_bands(passed)).groupBy(*NODE).agg(*[F.sum(name).alias(name) for name in SUMS])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined lists of each node, whose rows follow one another."""
    node, running = None, None
    as_batch = lambda rows: pa.RecordBatch.from_pylist(rows, pa.schema({"depth": pa.int64(), "key": pa.int64(), "ends_sha256": pa.string()}))
    for batch in batches:
        done = []
        for depth, key, ids in zip(*(batch[name].to_pylist() for name in ("depth", "key", "ids"))):
            if (depth, key) == node:
                running.update(b",")
            else:
                if node:
                    done.append({"depth": node[0], "key": node[1], "ends_sha256": running.hexdigest()})
                node, running = (depth, key), hashlib.sha256()
            running.update(ids.encode())
        yield as_batch(done)
    if node:
        yield as_batch([{"depth": node[0], "key": node[1], "ends_sha256": running.hexdigest()}])


def _ends(steps: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node."""
    ends = steps.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    lists = ends.groupBy(*NODE, F.floor(F.col("conv_id") / LISTED).alias("chunk")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return lists.repartition(*NODE).sortWithinPartitions(*NODE, "chunk").mapInArrow(_digest, "depth long, key long, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with parent_conv_id. Parents of very many nodes are sent to them instead of meeting them in one task."""
    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.col("n_children") * SENT_PARENTS > nodes.count()
    tried = nodes.join(F.broadcast(parents.where(many).drop("n_children")), ["depth", "parent"], "left")
    missing = F.col("parent_conv_id").isNull() & (F.col("depth") > 0)
    rest = tried.where(missing).drop("parent_conv_id").join(parents.where(~many).drop("n_children"), ["depth", "parent"])
    return tried.where(~missing).unionByName(rest)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns`` (conv_id, turn, role, text).

    conv_id is the smallest conversation that starts with the sequence, depth its number of turns and
    parent_conv_id the conv_id of the sequence without its last turn (null at the root, depth 0).
    n_convs counts the conversations that start with it, n_children the sequences one turn longer,
    n_leaves those below or equal that nothing continues. saved_tokens sums, over it and all below,
    the characters of the last text times the conversations after the first. ends_sha256 is the
    SHA-256 of the ids of the conversations that end there, ascending and comma-joined.

    Turns are ordered by turn, null first; equal numbers are put in an order that depends on their
    contents only, and repeated rows count as turns of their own. A null role or text is empty. Turns
    without a conv_id are ignored, as are other columns. ``conversations`` (conv_id) adds those
    without turns. No conversations give no rows.
    """
    ids = turns.select(F.col("conv_id").cast("long"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")))
    steps = materialise(_steps(turns, ids.where("conv_id is not null").distinct()))
    nodes = steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"), F.any_value("parent").alias("parent"), F.any_value("path").alias("path")
    )
    nodes = materialise(nodes)
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("chars")
    nodes = materialise(nodes.withColumns({"n_leaves": leaf, "saved_tokens": saved}).drop("chars"))
    whole = _with_parents(nodes.drop(*SUMS, "path")).join(_subtree_sums(steps, nodes), NODE).join(_ends(steps), NODE, "left")
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *SUMS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
