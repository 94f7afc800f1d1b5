"""Hashes of words and word windows over Arrow batches.

A word is a run of characters other than the space and the control characters 9 to 13. Texts of a
batch are handled as one flat array of word hashes plus the offset at which each text starts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text handled at once, so that a task's memory doesn't depend on the batch it is given.
SLICE_BYTES = 6_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose ``column`` holds about ``size`` bytes."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the offset of each text's first word (one more for the end)."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
    encoded = split.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()  # many times quicker than to_pylist
    table = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary))
    codes = encoded.indices.to_numpy()
    real = np.fromiter(map(bool, vocabulary), bool, len(vocabulary))[codes]
    before = np.concatenate([[0], np.cumsum(real)])
    return table[codes[real]], before[offsets]


def window_hashes(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Flat start positions of all windows of ``length`` words inside one text, and their hashes."""
    count = max(0, len(words) - length + 1)
    rolled = np.zeros(count, np.uint64)
    for k in range(length):
        rolled = rolled * _ODD + words[k:k + count]
    ends = np.repeat(offsets[1:], np.diff(offsets))[:count]
    starts = np.flatnonzero(np.arange(count) + length <= ends)
    return starts, mix(rolled[starts])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Index of the text that each flat position belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's bigint."""
    return values.view(np.int64)
