"""Runs of words that repeat with a period, such as a phrase pasted over and over.

Any run with three periods holds an aligned block of 2^k words, for the k at which the block is at
most as long as the period, that occurs again one period later. At each such scale the squared
differences between a block and the words after it are summed for all distances at once, by a
number-theoretic transform: whole numbers modulo a prime, so nothing is rounded. A sum of zero
marks a distance at which the block may occur again. From there the run is extended word by word,
which also rules out chance zeros.

Most blocks hold a word that doesn't return within reach and need no transform.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import mix, slices, word_hashes

#: 119 * 2^23 + 1, a prime with roots of unity for transforms of up to 2^23 numbers, and a generator.
PRIME, GENERATOR = 998244353, 3
#: Numbers transformed at once, and the longest block; longer scales look at several distances per block in turn.
AT_ONCE, LONGEST_BLOCK = 1 << 20, 1 << 20
PERIODS = 3

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@lru_cache
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = np.ones(max(1, size // 2), np.uint64)
    known = 1
    while known < len(powers):
        powers[known:2 * known] = powers[:known] * np.uint64(pow(root, known, PRIME)) % np.uint64(PRIME)
        known *= 2
    return powers


def correlate(blocks: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Sum of blocks[r, i] * texts[r, i + d] over i, modulo PRIME, for each row r and distance d below
    the length of a block. Texts are twice as long as blocks, and the length is a power of two."""
    prime, (rows, size) = np.uint64(PRIME), texts.shape
    turned = np.zeros_like(texts)
    turned[:, 0] = blocks[:, 0]
    turned[:, size - blocks.shape[1] + 1:] = blocks[:, :0:-1]
    spectra = np.concatenate([turned, texts])
    width = size
    while width > 1:  # leaves the numbers in bit-reversed order, which the way back undoes
        spectra = spectra.reshape(2 * rows, -1, 2, width // 2)
        left, right = spectra[:, :, 0], spectra[:, :, 1]
        spectra = np.stack([(left + right) % prime, (left + prime - right) % prime * _roots(width, False) % prime], 2)
        width //= 2
    spectra = spectra.reshape(2, rows, size)
    result = spectra[0] * spectra[1] % prime
    while width < size:
        result = result.reshape(rows, -1, 2, width)
        left, right = result[:, :, 0], result[:, :, 1] * _roots(2 * width, True) % prime
        result = np.stack([(left + right) % prime, (left + prime - right) % prime], 2)
        width *= 2
    return result.reshape(rows, size)[:, :blocks.shape[1]] * np.uint64(pow(size, -1, PRIME)) % prime


def occurrences(values: np.ndarray, starts: np.ndarray, length: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks of ``length`` values and distances from ``nearest`` on, below ``nearest + length``, at
    which the block seems to occur again."""
    prime, found = np.uint64(PRIME), [(np.empty(0, np.int64),) * 2]
    padded = np.concatenate([values, np.zeros(nearest + 2 * length, np.uint64)])
    for part in np.array_split(starts, max(1, len(starts) * 2 * length // AT_ONCE)):
        blocks = padded[part[:, None] + np.arange(length)]
        texts = padded[part[:, None] + nearest + np.arange(2 * length)]
        sums = np.cumsum(texts * texts % prime, axis=1)
        squares = sums[:, length - 1:-1].copy()
        squares[:, 1:] -= sums[:, :length - 1]
        squares = (squares + (blocks * blocks % prime).sum(axis=1)[:, None]) % prime
        rows, distances = np.nonzero(squares == 2 * correlate(blocks, texts) % prime)
        found.append((part[rows], distances + nearest))
    return tuple(np.concatenate(column) for column in zip(*found))


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """Number of leading positions at which both arrays are equal."""
    at, size = 0, 64
    while at < len(left):
        differs = left[at:at + size] != right[at:at + size]
        first = int(differs.argmax())
        if differs[first]:
            return at + first
        at, size = at + size, 2 * size
    return len(left)


def _next_same(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Distance from each word to the next equal one of its text, or a number beyond all distances."""
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    keys = mix(words ^ mix(owner))
    order = np.argsort(keys, kind="stable")
    distance = np.full(len(words), np.iinfo(np.int64).max)
    same = keys[order[1:]] == keys[order[:-1]]
    distance[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return distance


def periodic_runs(words: np.ndarray, offsets: np.ndarray, shortest: int) -> list[list[tuple[int, int, int]]]:
    """Start, length and smallest period of the longest possible runs of at least ``shortest`` words and
    three periods in each text, given the word hashes of all texts and the offset of each one's first."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in offsets[1:]]
    scale = 1 << (shortest // PERIODS).bit_length() - 1
    again, values = _next_same(words, offsets), mix(words) % np.uint64(PRIME)
    covered = np.zeros(len(words), np.int64)  # where a run found at an earlier scale ends, by position
    first = True
    while PERIODS * scale <= np.max(np.diff(offsets), initial=0) or first and len(words):
        length = min(scale, LONGEST_BLOCK)
        starts = np.arange(0, len(words) - length + 1, length)
        returns = again[:len(starts) * length].reshape(-1, length).max(axis=1) < 2 * scale
        starts = starts[returns & (covered[starts] < starts + 2 * scale + length)]
        nearest = [1, scale] if first else range(scale, 2 * scale, length)
        found = [occurrences(values, starts, length, near) for near in nearest] if len(starts) else []
        places, distances = (np.concatenate(column) for column in zip(*found)) if found else (starts, starts)
        order = np.lexsort((places, distances))
        texts = np.searchsorted(offsets, places[order], side="right") - 1
        seeds = zip(distances[order].tolist(), places[order].tolist(), texts.tolist(), offsets[texts].tolist(), offsets[texts + 1].tolist())
        done = (0, 0, 0)  # text, distance and end of the last stretch that was looked at
        for distance, at, text, low, high in seeds:
            end = at + distance + length
            if end > high or done[:2] == (text, distance) and end <= done[2]:
                continue
            if any(distance % q == 0 and s <= at - low and end - low <= s + n for s, n, q in runs[text]):
                continue  # several periods of a known run
            begin = at - _agreeing(words[low:at][::-1], words[low + distance:at + distance][::-1])
            end = at + distance + _agreeing(words[at:high - distance], words[at + distance:high])
            done = (text, distance, end)
            if end - begin >= max(shortest, PERIODS * distance):
                runs[text].append((begin - low, end - begin, distance))
                covered[begin:end] = np.maximum(covered[begin:end], end)
        scale, first = 2 * scale, False
    return [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def _collapse(shortest: int):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, offsets = word_hashes(batch["text"])
            found, texts = periodic_runs(hashes, offsets, shortest), []
            for text, runs in zip(batch["text"].to_pylist(), found):
                words = (text or "").encode().split()
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period:start + length] = False
                    words = compress(words, kept)
                texts.append(b" ".join(words).decode())
            lists = pa.array([[dict(zip(("start", "length", "period"), run)) for run in runs] for runs in found], pa.list_(RUN))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed_text"])

    return collapse


def collapse_periodic_runs(docs: DataFrame, shortest: int = 24) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, runs and collapsed_text.

    A run is a stretch of at least ``shortest`` words and three periods in which words one period apart are
    equal, and which no neighbouring word continues. Runs have a start (number of the first word, from
    0), a length and their smallest period, in words, and are sorted by start and period. In
    collapsed_text each run keeps its first period, and words are joined by one space. Null and empty
    texts have no runs and no words. Rows are judged alone, so equal ids don't matter. Other columns
    are ignored. ``shortest`` is at least 3.
    """
    if shortest < PERIODS:
        raise ValueError(f"shortest must be at least {PERIODS} words")
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_collapse(shortest), schema)
