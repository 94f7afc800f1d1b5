"""Periodic runs against a plain search at every period, over made-up texts with odd rows."""

import random

import numpy as np
import pytest

from salesmart.llm.periodic_runs import PRIME, collapse_periodic_runs, correlate


def plain_runs(words, shortest):
    runs = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inside = any(period % q == 0 and s <= start and start + length <= s + n for s, n, q in runs)
            if end > start and length >= max(shortest, 3 * period) and not inside:
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def made_text(draw):
    words = []
    while draw.random() < 0.8 and len(words) < 500:
        period, letters = draw.randint(1, draw.choice([2, 9, 40, 90])), draw.choice(["a", "ab", "abcdefghijklmnopq"])
        unit = ["".join(draw.choices(letters, k=draw.choice([1, 3]))) for _ in range(period)]
        words += (unit * 9)[:draw.randint(1, 8 * period)]
    return words


@pytest.mark.parametrize("shortest", [24, 3, 50])
def test_runs_equal_those_of_a_search_at_every_period(spark, shortest):
    draw = random.Random(shortest)
    texts = [None, "", " \n\t", "one", "a " * 23, "a " * 24, "a\n" * 5000, *(draw.choice([" ", "\n"]).join(made_text(draw)) for _ in range(120))]
    rows = [(k, text, 1) for k, text in enumerate(texts)] + [(5, texts[5], 1), (None, texts[6], 1)]
    found = collapse_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3), shortest).collect()
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = plain_runs(words, shortest)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((str(doc_id), runs, " ".join(word for k, word in enumerate(words) if k not in gone)))
    assert sorted((str(r.doc_id), [tuple(run) for run in r.runs], r.collapsed_text) for r in found) == sorted(want)


def test_no_rows_give_none(spark):
    assert collapse_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_correlation_is_exact():
    draw = np.random.default_rng(1)
    blocks, texts = draw.integers(0, PRIME, (3, 16)), draw.integers(0, PRIME, (3, 32))
    want = [[sum(int(b) * int(t) for b, t in zip(blocks[row], texts[row, d:])) % PRIME for d in range(16)] for row in range(3)]
    assert correlate(blocks.astype(np.uint64), texts.astype(np.uint64)).tolist() == want
