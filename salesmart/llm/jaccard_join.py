"""Groups of documents whose sets of word shingles have a high Jaccard similarity.

Candidates come from a partition of the shingle universe. Two sets of a size band that are similar
enough differ in at most H shingles. The universe is hashed into H + 1 segments, so at least one
segment is equal in both sets, and the hash of a segment's shingles is a signature to meet on.

A segment with very few shingles would meet many unrelated sets. There the cost of false partners
outweighs that of more signatures, so it is matched together with the next segment, which may then
differ by one shingle: the signatures are the next segment whole and with each shingle deleted.
This loses nothing. If every equal segment were followed by one with two differences or more, the
sets would differ in more than H shingles.

Most sets need no signatures. A set that is similar enough to another differs from it in a known share
of its shingles at most, so one with more shingles than that which no other set holds is similar to
none. A part of the universe, somewhat larger than that share, is enough to tell nearly all of these.
Equal sets are reduced to one representative as well.

Sets that share signatures, directly or through others, form a family; families are compared exactly,
in blocks of bounded size.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.words import mix, owners, signed, slices, window_hashes, word_hashes
from salesmart.workspace import materialise

#: Ratio of the largest to the smallest set size of a band. Wider bands need more segments,
#: narrower ones put each set into more bands.
BAND_WIDTH = 1.4
#: Segments with up to so many shingles are matched together with the next segment.
WEAK = 2
#: Part of the universe in which shingles are looked for in other sets, over the share that may differ.
LOOKED_AT = 1.5
#: Shingles of a family that one task compares. Larger families are compared block by block.
BLOCK_SHINGLES = 2_000_000
#: Sets of a family that one task compares.
BLOCK_SETS = 4_000


@lru_cache
def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest size, largest size and number of segments of each band.

    Bands overlap so that any two sets that can reach ``percent`` lie in one band together.
    """
    low = next((n for n in range(1, 1000) if (100 - percent) * (2 * n + 1) >= 100 + percent), None)
    lows, highs, segments = [], [], []
    while low is not None and low < 2**40:
        high = int(low * BAND_WIDTH)
        lows.append(low)
        highs.append(high)
        segments.append((100 - percent) * 2 * high // (100 + percent) + 1)
        low = -(-percent * (high + 1) // 100)
    return np.array(lows, np.int64), np.array(highs, np.int64), np.array(segments, np.int64)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, flat, and the offset of each text's first one."""
    words, offsets = word_hashes(pc.ascii_lower(texts))
    starts, hashes = window_hashes(words, offsets, length)
    cuts = np.searchsorted(starts, offsets)
    sets = []
    for k, (first, last) in enumerate(zip(cuts, cuts[1:])):
        if last > first:
            sets.append(np.unique(hashes[first:last]))
        else:  # fewer words than a shingle has: all of them together, if any
            short = words[offsets[k]:offsets[k + 1]]
            whole = window_hashes(short, np.array([0, len(short)]), len(short))[1] if len(short) else short
            sets.append(whole ^ np.uint64(len(short)))
    return np.concatenate([np.empty(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def segment_signatures(
    shingles: np.ndarray, offsets: np.ndarray, bands: np.ndarray, segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set within its band, and the index of the set that each belongs to."""
    base = np.concatenate([[0], np.cumsum(segments)])
    owner = owners(offsets)
    width = segments[owner].astype(np.uint64)
    slot = base[owner] + ((shingles >> np.uint64(7)) % width).astype(np.int64)
    spread = mix(shingles + np.uint64(1))
    sums = np.zeros(base[-1], np.uint64)
    np.add.at(sums, slot, spread)
    held = np.bincount(slot, minlength=base[-1])
    slot_owner = np.repeat(np.arange(len(segments)), segments)
    place = np.arange(base[-1]) - base[slot_owner]
    own = mix(sums + mix((bands[slot_owner] << 40 | place).astype(np.uint64)))
    weak = held <= WEAK
    before = np.where(place > 0, np.arange(base[-1]) - 1, base[slot_owner + 1] - 1)
    follows = np.flatnonzero(weak[before])
    near = np.flatnonzero(weak[before[slot]])
    pair = lambda first, rest: mix(own[first] + rest * np.uint64(0xD6E8FEB86659FD93))
    signatures = [own[~weak], pair(before[follows], sums[follows]), pair(before[slot[near]], sums[slot[near]] - spread[near])]
    holders = [slot_owner[~weak], slot_owner[follows], owner[near]]
    return np.concatenate(signatures), np.concatenate(holders)


def _looked_at(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Which shingles lie in the part of the universe where other holders are looked for."""
    return (shingles >> np.uint64(40)) % np.uint64(1000) < int(10 * LOOKED_AT * (100 - percent))


def _prints(shingles: np.ndarray, offsets: np.ndarray, salt: int) -> np.ndarray:
    """A hash of each set as a whole."""
    prints = np.zeros(len(offsets) - 1, np.uint64)
    np.add.at(prints, owners(offsets), mix(shingles ^ np.uint64(salt)))
    return prints


def _describe(length: int, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, offsets = shingle_sets(batch["text"], length)
            looked_at = np.bincount(owners(offsets)[_looked_at(shingles, percent)], minlength=batch.num_rows)
            prints = [pa.array(signed(_prints(shingles, offsets, salt))) for salt in (11, 13)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets)), pa.array(looked_at), *prints], ["doc_id", "n_shingles", "looked_at", "print_a", "print_b"]
            )

    return describe


def _held(length: int, percent: int):
    """Rows (shingle, print_a, shared). Within a batch one set stands for all that hold a shingle, with
    shared = 1 if there are others. Each of the others has one row with the number of such shingles,
    so a passage that many texts share doesn't gather in one task."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, offsets = shingle_sets(batch["text"], length)
            chosen = _looked_at(shingles, percent)
            holders, shingles = _prints(shingles, offsets, 11)[owners(offsets)[chosen]], shingles[chosen]
            order = np.lexsort((holders, shingles))
            shingles, holders = shingles[order], holders[order]
            first, fresh = np.ones(len(order), bool), np.ones(len(order), bool)
            first[1:] = shingles[1:] != shingles[:-1]
            fresh[1:] = first[1:] | (holders[1:] != holders[:-1])
            shingles, holders, first = shingles[fresh], holders[fresh], first[fresh]
            shared = np.zeros(len(first), np.int64)
            shared[:-1] = first[:-1] & ~first[1:]
            alone = np.flatnonzero(first)
            alone = alone[np.argsort(holders[alone], kind="stable")]  # rows of a set side by side take fewer bytes
            others, counts = np.unique(holders[~first], return_counts=True)
            columns = [np.concatenate([shingles[alone], mix(others)]).view(np.int64), np.concatenate([holders[alone], others]).view(np.int64), np.concatenate([shared[alone], counts])]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["shingle", "print_a", "shared"])

    return held


def _sign(length: int, percent: int):
    """Rows (signature, band, doc_id, partner). Within a batch the smallest document with a signature
    stands for all that have it; the others name it as their partner and needn't meet anyone else."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lows, highs, segments = size_bands(percent)
        for batch in slices(batches, "text"):
            shingles, offsets = shingle_sets(batch["text"], length)
            sizes, owner, ids = np.diff(offsets), owners(offsets), batch["doc_id"].to_numpy()
            first = np.searchsorted(highs, sizes)  # the lowest band that reaches this size
            last = np.searchsorted(lows, sizes, side="right") - 1  # the highest one that begins at or below it
            for step in range(np.max(last - first, initial=-1) + 1):
                band = first + step
                inside = band <= last
                picked = np.flatnonzero(inside)
                cuts = np.concatenate([[0], np.cumsum(sizes[picked])])
                found, holder = segment_signatures(shingles[inside[owner]], cuts, band[picked], segments[band[picked]])
                holder = picked[holder]
                order = np.lexsort((ids[holder], found))
                found, holder = found[order], holder[order]
                fresh = np.ones(len(found), bool)
                fresh[1:] = found[1:] != found[:-1]
                partner = ids[holder[np.maximum.accumulate(np.where(fresh, np.arange(len(found)), 0))]]
                order = np.argsort(holder, kind="stable")  # rows of a document side by side take fewer bytes
                columns = [pa.array(signed(found[order])), pa.array(band[holder[order]].astype(np.int32)), pa.array(ids[holder[order]]),
                           pa.array(partner[order], mask=fresh[order])]
                yield pa.RecordBatch.from_arrays(columns, ["signature", "band", "doc_id", "partner"])

    return sign


def _sets(length: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, offsets = shingle_sets(batch["text"], length)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(signed(shingles)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["families"], lists], ["doc_id", "families", "shingles"])

    return sets


def similar_pairs(sizes: np.ndarray, shingles: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join the given sets into their groups (a spanning forest of all links)."""
    count = len(sizes)
    owner = np.repeat(np.arange(count), sizes)
    _, codes, often = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = often[codes] > 1
    owner, codes = owner[shared], codes[shared]
    holders = owner[np.argsort(codes, kind="stable")]
    ends = np.cumsum(np.bincount(codes, minlength=len(often)))
    cuts = np.searchsorted(owner, np.arange(count + 1))
    group = np.arange(count)
    for k in range(count):
        own = codes[cuts[k]:cuts[k + 1]]
        lengths = often[own]
        total = np.cumsum(lengths)
        if len(own):
            places = np.repeat(ends[own] - total, lengths) + np.arange(total[-1])
            common = np.bincount(holders[places], minlength=count)
            linked = np.flatnonzero((100 + percent) * common >= percent * (sizes + sizes[k]))
            for other in linked[group[linked] != group[k]]:
                if group[other] != group[k]:
                    group[group == group[other]] = group[k]
                    yield k, int(other)


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        lists, ids = table["shingles"].combine_chunks(), table["doc_id"].to_numpy()
        sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
        found = np.array(list(similar_pairs(sizes, lists.flatten().to_numpy(), percent)), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]}, schema=pa.schema({"a": pa.int64(), "b": pa.int64()}))

    return compare


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Texts are lower-cased (A to Z) and cut into distinct shingles of ``shingle_words`` words; a text
    with fewer words has all of them as its one shingle. Two texts link when
    ``100 * intersection >= percent * union``. component_id is the smallest doc_id reachable by
    links. Null and empty texts have no shingles and stay alone. Rows without a doc_id get no
    component unless an equal text has an id. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = materialise(docs.mapInArrow(_describe(shingle_words, percent), "doc_id long, n_shingles long, looked_at long, print_a long, print_b long"))
    prints = ["n_shingles", "print_a", "print_b"]
    classes = described.where("n_shingles > 0").groupBy(prints).agg(F.min("doc_id").alias("doc_id"), F.max("looked_at").alias("looked_at"))
    possible = materialise(docs.join(_with_company(docs, classes, shingle_words, percent), "doc_id", "left_semi"))
    signatures = possible.mapInArrow(_sign(shingle_words, percent), "signature long, band int, doc_id long, partner long")
    smallest = F.min("doc_id").over(Window.partitionBy("signature", "partner"))
    meetings = signatures.withColumn("partner", F.coalesce("partner", smallest)).where("partner < doc_id").select("band", "doc_id", "partner").distinct()
    families = connected_components(meetings.select(F.struct("band", "doc_id").alias("a"), F.struct("band", F.col("partner").alias("doc_id")).alias("b")))
    links = materialise(_links(possible, families, classes, shingle_words, percent))
    groups = connected_components(links)
    labelled = classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *prints, F.coalesce("component", "doc_id").alias("component_id")
    )
    return described.select("doc_id", *prints).join(labelled, prints, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _with_company(docs: DataFrame, classes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """doc_id of the ``classes`` that can be similar to another one: not too many of the shingles looked at
    are theirs alone."""
    same = Window.partitionBy("shingle")
    held = docs.mapInArrow(_held(shingle_words, percent), "shingle long, print_a long, shared long")
    held = held.withColumns({"least": F.min("print_a").over(same), "most": F.max("print_a").over(same)}).where("shared > 0 or least < most")
    shared = held.groupBy("print_a").agg(F.sum(F.greatest("shared", F.lit(1))).alias("shared"))
    own = F.col("looked_at") - F.coalesce("shared", F.lit(0))
    return classes.join(shared, "print_a", "left").where(100 * own <= (100 - percent) * F.col("n_shingles")).select("doc_id")


def _links(docs: DataFrame, families: DataFrame, classes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Exact links within families, each family compared in blocks of bounded size."""
    sizes = classes.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    members = families.select(F.col("node.doc_id").alias("doc_id"), F.col("component").alias("family")).join(sizes, "doc_id")
    blocks = (
        members.groupBy("family")
        .agg(F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"), F.count("*").alias("members"))
        .where("members > 1")
    )
    places = members.join(blocks, "family").groupBy("doc_id").agg(F.collect_set(F.struct("family", "blocks")).alias("families"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (
        docs.join(places, "doc_id")
        .mapInArrow(_sets(shingle_words), "doc_id long, families array<struct<family: struct<band: int, doc_id: long>, blocks: int>>, shingles array<long>")
        .select("doc_id", "shingles", F.inline("families"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "shingles", "family", F.least("other", block).alias("left"), F.greatest("other", block).alias("right"))
        .groupBy("family", "left", "right")
        .applyInArrow(_compare(percent), "a long, b long")
    )
