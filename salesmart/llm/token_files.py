"""Token ids of a corpus in binary files whose documents can be read one by one.

A file is a row of independent zstandard frames followed by a seek table in a skippable frame, in
the layout of zstandard's public seekable format: per frame its compressed size, its size and the
low 32 bits of the XXH64 of its content. Any zstandard tool can decompress the whole file, and a
reader decompresses only the frames that hold the documents it wants.

Content of a frame, little-endian: number of documents (uint32); per document its id (int64), 1 if
the id is null (uint32) and its number of token ids (uint32); then all token ids (uint32).
"""

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.shared_files import open_store, written_whole
from salesmart.llm.words import slices
from salesmart.workspace import materialise, new_folder

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
DOCUMENT = np.dtype([("doc_id", "<i8"), ("null", "<u4"), ("tokens", "<u4")])
SEEK = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: Token ids per frame: larger frames compress better, smaller ones are quicker to pick documents from.
FRAME_TOKENS = 400_000
#: Frames that one task reads back.
FRAMES_A_TASK = 16
#: Distinct parts of words whose ids a worker remembers.
REMEMBERED = 700_000

#: Letters that have one lower-case form, and marks that a tokenizer parts from a word before them.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = ".,;:!?*#$%&"
#: End of the last token of a word, in vocabularies that have one.
WORD_END = "</w>"
#: Words encoded as one text.
TOGETHER = 20_000


class WordEncoder:
    """Ids of whole texts from a tokenizer that treats words between spaces on their own.

    Each distinct word is encoded once. With ``lower_case`` the tokenizer is known to ignore case
    and to part letters from closing marks, so such forms of a word share one encoding.
    """

    def __init__(self, path: str, lower_case: bool):
        from tokenizers import Tokenizer

        self.tokenizer, self.lower_case = Tokenizer.from_file(path), lower_case
        self.known: dict[str, bytes] = {"": b""}
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    def _parts(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Each word as a part that it shares with its other forms, and the marks that follow."""
        plain = pc.match_substring_regex(words, f"^[{LETTERS}]+[{MARKS}]*$" if self.lower_case else "^$")
        core = pc.utf8_rtrim(words, MARKS)
        marks = pc.if_else(plain, pc.replace_substring_regex(words, f"^[{LETTERS}]+", ""), "")
        return pc.if_else(plain, pc.utf8_lower(core), words), marks

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts. Words of letters go in as one text where the tokenizer marks word ends."""
        words = list(filter(re.compile(f"[{LETTERS}]+").fullmatch, parts)) if self.ends.any() else []
        for start in range(0, len(words), TOGETHER):
            some = words[start:start + TOGETHER]
            (encoded,) = self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)
            ids = np.array(encoded.ids, np.uint32)
            ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            packed = ids.tobytes()
            self.known.update((word, packed[a:b]) for word, a, b in zip(some, [0, *ends], ends))
        others = [part for part in parts if part not in self.known]
        for part, encoded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[part] = np.array(encoded.ids, np.uint32).tobytes()

    def _ids(self, parts: pa.Array) -> pa.ListArray:
        """The list of ids of each part."""
        parts = parts.dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()  # many times quicker than to_pylist
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        self._learn([part for part in distinct if part not in self.known])
        ids = [self.known[part] for part in distinct]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32) // 4
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.uint32)).take(parts.indices)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, flat, and the number of ids of each text."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        # Each word's part is followed by its marks; every second offset then bounds whole words.
        order = np.arange(2 * len(words.dictionary)).reshape(2, -1).T.ravel()
        parts = self._ids(pa.concat_arrays(self._parts(words.dictionary)).take(pa.array(order)))
        ids = pa.ListArray.from_arrays(parts.offsets.take(pa.array(np.arange(0, len(parts) + 1, 2))), parts.values).take(words.indices)
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        return ids.values.to_numpy(), np.diff(ids.offsets.to_numpy()[offsets])


@lru_cache(maxsize=1)
def word_encoder(path: str, lower_case: bool) -> WordEncoder:
    return WordEncoder(path, lower_case)


def frame_content(ids: np.ndarray, lengths: np.ndarray, doc_ids: pa.Array) -> bytes:
    table = np.zeros(len(lengths), DOCUMENT)
    table["doc_id"], table["null"], table["tokens"] = pc.fill_null(doc_ids, 0), doc_ids.is_null(), lengths
    return struct.pack("<I", len(table)) + table.tobytes() + ids.astype("<u4").tobytes()


def documents_of(content: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, token ids) of each document of a frame."""
    (count,) = struct.unpack_from("<I", content)
    table = np.frombuffer(content, DOCUMENT, count, 4)
    ids = np.frombuffer(content, "<u4", offset=4 + table.nbytes)
    for row, part in zip(table, np.split(ids, np.cumsum(table["tokens"], dtype=np.int64)[:-1]) if count else []):
        yield None if row["null"] else int(row["doc_id"]), part


def _write(folder: str, tokenizer: str, end_id: int, lower_case: bool):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = word_encoder(tokenizer, lower_case), TaskContext.get().partitionId()
        path, table, rows = f"{folder}/part-{part:06d}.zst", [], []
        with written_whole(path) as put:
            offset = 0
            for batch in slices(batches, "text"):
                ids, lengths = encode(batch["text"])
                ends = np.cumsum(lengths)
                ids, lengths, ends = np.insert(ids, ends, end_id), lengths + 1, ends + np.arange(1, len(ends) + 1)
                cuts = [0, *(np.flatnonzero(np.diff(ends // FRAME_TOKENS)) + 1), len(ends)]
                for first, last in zip(cuts, cuts[1:]):
                    begin, end = ends[first] - lengths[first], ends[last - 1]
                    content = frame_content(ids[begin:end], lengths[first:last], batch["doc_id"][first:last])
                    packed = zstandard.compress(content, 3)
                    put(packed)
                    table.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
                    rows.append((part, path, len(table) - 1, offset, len(packed), int(end - begin), batch["doc_id"][first:last].to_pylist()))
                    offset += len(packed)
            put(seek_table(table))
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(FRAMES.names, r)) for r in rows], FRAMES)

    return write


FRAMES = pa.schema({"part": pa.int32(), "path": pa.string(), "frame": pa.int32(), "offset": pa.int64(), "packed": pa.int64(), "tokens": pa.int64(), "doc_ids": pa.list_(pa.int64())})


def seek_table(frames: list[tuple[int, int, int]]) -> bytes:
    entries = np.array(frames, SEEK).tobytes()
    return struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0x80, SEEKABLE)


def read_seek_table(path: str) -> np.ndarray:
    """Compressed size, size and checksum of each frame, from the end of the file."""
    store, name = open_store(path)
    with store.open_input_file(name) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        return np.frombuffer(file.read_at(count * SEEK.itemsize, size - 9 - count * SEEK.itemsize), SEEK)


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 1, order: list[Column] | None = None, lower_case: bool = True
) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text), append ``end_id`` and write the ids.

    Documents follow each other by ``order`` (doc_id, then a hash of the text), through the files in name order.
    Null and empty texts have the end id alone. The folder is a new one under the session's
    checkpoint folder unless given. Returns the frames written: part, path, frame, offset, packed
    (bytes), tokens and doc_ids (of the documents in it). An empty table gives no frames. ``lower_case`` says that the tokenizer
    ignores case; see WordEncoder.
    """
    folder = folder or new_folder(docs.sparkSession, "tokens")
    order = order or [F.col("doc_id"), F.xxhash64("text")]
    keys = [key.alias(f"order_{k}") for k, key in enumerate(order)]
    names = [f"order_{k}" for k in range(len(order))]
    placed = docs.select(F.col("doc_id").cast("long"), "text", *keys).repartitionByRange(*names).sortWithinPartitions(*names)
    write = _write(folder, tokenizer, end_id, lower_case)
    return materialise(placed.select("doc_id", "text").mapInArrow(write, "part int, path string, frame int, offset long, packed long, tokens long, doc_ids array<long>"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for frame in batch.to_pylist():
            store, name = open_store(frame["path"])
            with store.open_input_file(name) as file:
                content = zstandard.decompress(file.read_at(frame["packed"], frame["offset"]))
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != read_seek_table(frame["path"])[frame["frame"]]["checksum"]:
                raise ValueError(f"frame {frame['frame']} of {frame['path']} is damaged")
            found = list(documents_of(content))
            lengths = np.array([len(ids) for _, ids in found], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id for doc_id, _ in found], pa.int64()), pa.array(frame["start"] + np.cumsum(lengths) - lengths),
                 pa.array(lengths), pa.array([ids.tobytes() for _, ids in found], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(frames: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The documents in the given frames: doc_id, start (ids of all documents before it), n_tokens
    and ids (little-endian uint32). Checksums are verified.

    Given ``wanted`` (doc_id), only these documents are returned, and only frames that hold one of them are
    read. Ids that no document has, repeated ones and nulls in ``wanted`` add nothing."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = frames.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("frame").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0))
    placed = frames.join(parts, "part").select("path", "frame", "offset", "packed", start.alias("start"))
    if wanted is not None:
        holding = frames.select("path", "frame", F.explode("doc_ids").alias("doc_id")).join(wanted, "doc_id", "left_semi")
        placed = placed.join(holding, ["path", "frame"], "left_semi")
    spread = placed.repartition(frames.count() // FRAMES_A_TASK + 1, "path", "frame")
    documents = spread.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")
    return documents if wanted is None else documents.join(wanted, "doc_id", "left_semi")
