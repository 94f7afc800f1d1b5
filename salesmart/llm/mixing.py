"""Mixing of sources to target weights that change over the training run.

Each source has a weight schedule over training time 0 to 1. Its integral is the source's demand.
A source's documents, in a fixed pseudo-random order and repeated where demand exceeds supply, fill
that demand. A document at some share of the source's cumulative demand gets the time at which the
integrated schedule reaches that share as its position. Sorting all documents by position gives
the training order, in which every stretch is mixed by the weights that hold then.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pieces that a source's order is cut into for its running total, so that no task sums a whole source.
PIECES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """``sources`` (source, source_size, weight) with the words that each shall give, as target.

    The targets share the sum of all sizes by weight. None exceeds ``max_repeats`` times its
    source's size; what is cut off is shared among the others by weight until none is above.
    Sources fill up in the order of size per weight, so one running total finds the common level.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("full_at"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0.0))
    ranked = sources.withColumn("limit", limit).withColumn("full_at", F.col("limit") / F.col("weight"))
    level = (F.sum("source_size").over(everything) - before("limit")) / (F.sum("weight").over(everything) - before("weight"))
    ranked = ranked.withColumn("level", level)
    first_below = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source", "level"))).over(everything)
    target = F.least("limit", F.coalesce(first_below.level * F.col("weight"), F.col("limit")))
    return ranked.withColumn("target", target).drop("limit", "full_at", "level")


def time_of_share(share: Column, start: Column) -> Column:
    """Time at which a schedule that runs straight from ``start`` (0 to 2) to ``2 - start`` has
    given ``share`` of its total: the inverse of start * t + (1 - start) * t * t."""
    bend = 1 - start
    root = F.sqrt(F.greatest(start * start + 4 * bend * share, F.lit(0.0)))
    return F.least(2 * share / F.greatest(start + root, F.lit(1e-12)), F.lit(1.0))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), starts: tuple[float, ...] = (1.5, 1.0, 0.5), max_repeats: int = 3) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): doc_id, size, source_size, target, taken and
    positions.

    size counts the words of the text (null: 0). Sources in code point order, null last, have the
    given ``weights`` in turn; ``starts`` gives the relative weight with which each of them starts
    into the run, 1 being constant. taken is size times the number of repeats, and positions holds
    the training time of each repeat. The taken words of a source miss its target by half a
    document at most. A text without words is never taken. Rows with equal ids count as documents
    of their own. The same rows give the same mix, however they are stored.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ).withColumn("draw", F.xxhash64("doc_id", "source"))
    rows = rows.withColumn("piece", F.pmod(F.shiftright("draw", 20), F.lit(PIECES)))
    pieces = rows.groupBy("source", "piece").agg(F.sum("size").alias("piece_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights))) + 1
    pick = lambda values, k: F.element_at(F.array(*[F.lit(float(v)) for v in values]), k)
    sources = pieces.groupBy("source").agg(F.sum("piece_size").alias("source_size")).withColumn("turn", turn)
    sources = source_targets(sources.withColumns({"weight": pick(weights, F.col("turn")), "start": pick(starts, F.col("turn"))}), max_repeats)
    earlier = lambda *by: Window.partitionBy("source", *by).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("piece_start", F.coalesce(F.sum("piece_size").over(earlier().orderBy("piece")), F.lit(0)))
    pieces = pieces.withColumnRenamed("source", "of").join(sources, F.col("of").eqNullSafe(F.col("source"))).drop("of")
    pieces = pieces.select(F.col("source").alias("of"), F.col("piece").alias("at"), "piece_start", "source_size", "target", "start")
    inside = F.coalesce(F.sum("size").over(earlier("piece").orderBy("draw", "doc_id", "size")), F.lit(0))
    placed = rows.withColumn("inside", inside).join(pieces, F.col("source").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("at")))
    begin = F.col("piece_start") + F.col("inside")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.col("target") - whole * F.col("source_size")
    repeats = F.when(F.col("size") > 0, whole + F.when(begin + F.col("size") / 2 <= rest, 1).otherwise(0)).otherwise(0).cast("int")
    share = lambda k: (k * F.col("source_size") + F.col("begin")) / F.greatest("target", F.lit(1.0))
    times = F.when(F.col("repeats") > 0, F.transform(F.sequence(F.lit(0), F.col("repeats") - 1), lambda k: time_of_share(F.least(share(k), F.lit(1.0)), F.col("start"))))
    return placed.withColumns({"begin": begin, "repeats": repeats}).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"),
        F.coalesce(times, F.array().cast("array<double>")).alias("positions"),
    )


def training_order(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, range-sorted by position.

    ``mixed`` is the result of mix_sources over the same documents, whose ids must be unique.
    """
    positions = mixed.where("taken > 0").select(F.col("doc_id").alias("mixed_id"), F.explode("positions").alias("position"))
    rows = docs.select(F.struct("*").alias("row"))  # whose columns may have any names
    joined = rows.join(positions, F.col("row.doc_id") == F.col("mixed_id"))
    return joined.orderBy("position", "mixed_id").select("row.*")
