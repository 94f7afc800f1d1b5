"""Toxicity scores on held-out documents, and over odd rows. The made-up texts hold mild insults."""

import random

import pytest

from salesmart.llm import reports
from salesmart.llm.toxicity import TRANSDUCERS, compose, score_toxicity

SCHEMA = "doc_id long, text string, score string"


def pattern_of(*words):
    moves, patterns = compose(TRANSDUCERS)
    state = 0
    for word in words:
        state = moves[state][word]
    return patterns[state]


def test_patterns_of_clauses():
    assert pattern_of("target", "other", "insult") == "insult target"
    assert pattern_of("negation", "other", "other", "insult") == "insult negated"
    assert pattern_of("negation", "other", "other", "other", "insult") == "insult"
    assert pattern_of("report", "target", "threat", "insult") == "insult threat target reported"
    assert pattern_of("insult", "report", "negation") == "insult"
    assert pattern_of("other") == ""


def test_held_out_documents_are_told_apart(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scores = reports.toxicity(spark, tables)
    rows = scores.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == label] for label in (1, 0))
    assert sum(toxic) / len(toxic) > 0.85 and sum(clean) / len(clean) < 0.01


@pytest.fixture
def made(spark):
    draw = random.Random(4)
    prose = lambda n: ["".join(draw.choices("abcdefg", k=6)) for _ in range(n)]
    texts = []
    for k in range(300):
        words = prose(60)
        if k % 5 == 0:
            words[draw.randrange(60)] = "grumb" + draw.choice(["ler", "lig", "lor"])
        texts.append((k, " ".join(words), "x"))
    labels = spark.createDataFrame([(k, int(k % 5 == 0), 0) for k in range(300)] + [(7, None, 0), (None, 1, 0)], "doc_id long, toxic int, text int")
    return texts, labels


def test_word_beginnings_carry_over_to_new_words_and_odd_rows(spark, made):
    texts, labels = made
    odd = [(900, "you grumblurk!", "x"), (901, None, "x"), (902, "", "x"), (902, "", "x"), (None, "grumbles", "x"), (903, "word " * 50_000, "x")]
    found = score_toxicity(spark.createDataFrame(texts + odd, SCHEMA), labels).collect()
    assert len(found) == len(texts) + len(odd)
    assert all(0 <= r.score <= 1 for r in found)
    high = sorted(str(r.doc_id) for r in found if r.score >= 0.3)
    assert high == sorted([str(k) for k in range(0, 300, 5)] + ["900", "None"])


def test_without_toxic_labels_or_rows(spark, made):
    texts, labels = made
    docs = spark.createDataFrame(texts, SCHEMA)
    for none in (labels.where("toxic = 0"), labels.limit(0)):
        assert {r.score for r in score_toxicity(docs, none).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels).count() == 0
