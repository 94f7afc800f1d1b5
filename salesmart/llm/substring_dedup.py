"""Removal of passages that an earlier document already holds.

A passage of ``window`` words counts as repeated when the same words also start in a document with
a smaller doc_id. To find such passages without shuffling every window, only short anchors at cover
positions are hashed first. COVER is a difference cover modulo PERIOD: for any two positions there
is a shift below PERIOD that moves both onto cover positions. Two equal passages of PERIOD - 1 +
anchor words or more therefore share an anchor at the same distance from their starts. Only anchors
that several documents hold are extended to whole passages, which then decide.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from salesmart.llm.words import mix, owners, signed, slices, window_hashes, word_hashes

PERIOD = 7
#: Every difference modulo 7 is a difference of two of these.
COVER = np.array([True, True, False, True, False, False, False])
#: Anchor hashes keep 48 bits, which shuffle in fewer bytes; a chance match costs a second look only.
ANCHOR_BITS = np.uint64(0xFFFFFFFFFFFF)


def _anchors(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and offsets of the texts; flat positions and hashes of their anchors."""
    words, offsets = word_hashes(texts)
    starts, hashes = window_hashes(words, offsets, window - PERIOD + 1)
    inside = starts - offsets[:-1][owners(offsets)[starts]]
    chosen = COVER[inside % PERIOD]
    return words, offsets, starts[chosen], hashes[chosen] & ANCHOR_BITS


def _met(hashes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """Hashes with their documents: (hash, doc_id, met, known).

    Within this batch the smallest document stands for all that hold a hash, in a row that meets those
    of other batches. It has met a larger document (met = 1) or none yet (0). The other documents
    are known to have met a smaller one (met = 2). They have one row each with all such hashes in
    known, so a passage that many documents share doesn't gather in one task.
    """
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])
    hashes, ids = hashes[fresh], ids[fresh]
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    met = np.zeros(len(hashes), np.int8)
    met[:-1][first[:-1] & ~first[1:]] = 1
    order = np.argsort(ids, kind="stable")  # rows of a document side by side take fewer bytes
    alone, rest = order[first[order]], order[~first[order]]
    others, starts = np.unique(ids[rest], return_index=True)
    ends = np.concatenate([np.zeros(len(alone), np.int32), starts, [len(rest)]]).astype(np.int32)
    known = pa.ListArray.from_arrays(pa.array(ends), pa.array(signed(hashes[rest])))
    return pa.RecordBatch.from_arrays(
        [pa.array(signed(np.concatenate([hashes[alone], mix(others.view(np.uint64))]))), pa.array(np.concatenate([ids[alone], others])),
         pa.array(np.concatenate([met[alone], np.full(len(others), 2, np.int8)])), known],
        ["hash", "doc_id", "met", "known"],
    )


MET = "hash long, doc_id long, met byte, known array<long>"


def _find_anchors(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, offsets, starts, hashes = _anchors(batch["text"], window)
            yield _met(hashes, batch["doc_id"].to_numpy()[owners(offsets)[starts]])

    return find


def _marked(found: pa.Array, owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes are in the list that ``found`` holds for their own text."""
    lists = found.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    lengths = np.diff(found.offsets.to_numpy())
    salt = mix(np.arange(len(found), dtype=np.uint64))
    return np.isin(hashes ^ salt[owner], lists ^ salt[np.repeat(np.arange(len(found)), lengths)])


def _extend(window: int):
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, offsets, starts, anchors = _anchors(batch["text"], window)
            owner = owners(offsets)
            shared = starts[_marked(batch["found"], owner[starts], anchors)]
            near = np.zeros(len(words) + PERIOD, bool)
            for back in range(PERIOD):
                near[shared - back] = True  # starts outside the text only add passages to look at
            passages, hashes = window_hashes(words, offsets, window)
            chosen = near[passages]
            yield _met(hashes[chosen], batch["doc_id"].to_numpy()[owner[passages[chosen]]])

    return extend


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, offsets = word_hashes(batch["text"])
            passages, hashes = window_hashes(words, offsets, window)
            repeated = passages[_marked(batch["found"], owners(offsets)[passages], hashes)]
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, repeated, 1)
            np.add.at(edges, repeated + window, -1)
            keep = np.cumsum(edges[:-1]) == 0
            texts, counts = [], []
            for text, first, last in zip(batch["text"].to_pylist(), offsets, offsets[1:]):
                kept = keep[first:last]
                texts.append(b" ".join(compress((text or "").encode().split(), kept)).decode())
                counts.append(int(last - first - kept.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets)), pa.array(counts, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return remove


def _lists(rows: DataFrame, condition: str) -> DataFrame:
    """Per document the hashes whose meeting over all batches fulfils ``condition``."""
    same = Window.partitionBy("hash")
    single, known = F.collect_set(F.when(F.col("met") < 2, F.col("hash"))), F.flatten(F.collect_list(F.when(F.col("met") == 2, F.col("known"))))
    return (
        rows.withColumns({"least": F.min("doc_id").over(same), "most": F.max("doc_id").over(same)})
        .where(condition).groupBy("doc_id").agg(F.concat(single, known).alias("found"))
    )


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and kept_text.

    Every word covered by a passage of ``window`` words that also starts in a document with a
    smaller doc_id is removed; kept_text joins the others by one space. Passages are judged on the
    input, not on what is left. Null and empty texts have no words. Rows that share a doc_id don't
    remove from each other. Rows without a doc_id stay whole and remove nothing. Other columns are
    ignored. ``window`` is at least 8.
    """
    if window <= PERIOD:
        raise ValueError(f"window must exceed {PERIOD} words")
    if docs.schema["doc_id"].dataType != LongType():
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    docs = docs.select("doc_id", "text")  # without a cast both joins below share one shuffle of the texts
    known = docs.where("doc_id is not null")
    anchors = _lists(known.mapInArrow(_find_anchors(window), MET), "met > 0 or least < most")
    passages = _lists(known.join(anchors, "doc_id").mapInArrow(_extend(window), MET), "met = 2 or least < doc_id")
    found = known.join(passages, "doc_id", "left").unionByName(docs.where("doc_id is null"), allowMissingColumns=True)
    return found.withColumn("found", F.coalesce("found", F.array().cast("array<long>"))).mapInArrow(
        _remove(window), "doc_id long, n_words long, n_removed long, kept_text string"
    )
