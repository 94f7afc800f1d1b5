"""Personal data in texts, and words that give it away.

Mail addresses, IP addresses, card and phone numbers are found by pattern. Hiding them isn't enough
where a word beside them, such as a nickname, appears in the corpus mostly beside that same address
or number: whoever sees the word can tell what was hidden. The co-occurrence of words and hidden
values over the corpus tells how much uncertainty a word leaves; words that leave too little are
hidden as well.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import signed, slices
from salesmart.workspace import materialise

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9.]{7,}")
ADDRESS = re.compile(r"[0-9]+\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
TERM = re.compile(r"[^\W\d_]+")
#: Words on each side of a hidden value, on its line or others, that count as beside it.
BESIDE = 12
#: A word is hidden if it leaves less uncertainty than this, in bits, and is seen beside the same
#: value in at least so many different surroundings. Copies of a text are one surrounding.
LEAST_BITS, SURROUNDINGS = 1.0, 3
#: Words under suspicion are sent to every task up to this number (16 bytes each), and joined by shuffling beyond.
SENT_TERMS = 1_000_000


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_values(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of every address and number, in order."""
    found, last = [], 0
    if "@" in text:
        for match in DOMAIN.finditer(text):
            before = text[last:match.start()]
            local = len(before) - len(before.rstrip(LOCAL_PART))
            if local:
                last = match.end()
                found.append((match.start() - local, 0, last))
    if DIGIT.search(text):
        for run in NUMBERS.finditer(text):
            if run[0].count(".") >= 3:
                for match in ADDRESS.finditer(text, run.start(), run.end()):
                    if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
                        found.append((match.start(), 1, match.end()))
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((match.start(), 2, match.end()))
        if "+" in text:
            for match in PHONE.finditer(text):
                if 9 <= len(DIGIT.findall(match[0])) <= 15:
                    found.append((match.start(), 3, match.end()))
    return sorted(found)


def without_values(text: str, values: list[tuple[int, int, int]]) -> str:
    """``text`` with a digit for each character of a value, so that no word is found there."""
    parts, at = [], 0
    for start, _, end in values:
        parts += [text[at:start], "0" * (end - max(at, start))]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def words_beside(text: str, values: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Words near each value: hash of the value, of the word and of the surroundings, and the place.
    A word near several places of one value counts once."""
    number = lambda part: xxhash.xxh64_intdigest(part) - 2**63
    places = [match.span() for match in TERM.finditer(without_values(text, values))]
    starts, done = [start for start, _ in places], {}
    for start, kind, end in values:
        value = number(text[start:end].lower() if kind < 2 else "".join(DIGIT.findall(text[start:end])))
        middle = bisect_left(starts, start)
        first, last = max(middle - BESIDE, done.get(value, 0)), min(middle + BESIDE, len(places))
        if first < last:
            done[value] = last
            beside = [text[s:e] for s, e in places[max(middle - BESIDE, 0):last]]
            around = number(" ".join(beside))
            for s, e in places[first:last]:
                yield {"value": value, "term": number(text[s:e].lower()), "around": around, "start": s, "end": e}


SPANS = pa.list_(pa.struct({"start": pa.int32(), "order": pa.int32(), "end": pa.int32()}))
BESIDES = pa.list_(pa.struct({"value": pa.int64(), "term": pa.int64(), "around": pa.int64(), "start": pa.int32(), "end": pa.int32()}))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        spans, beside = [], []
        for text in batch["text"].to_pylist():
            values = find_values(text or "")
            spans.append([{"start": s, "order": k, "end": e} for s, k, e in values])
            beside.append(list(words_beside(text, values)) if values else [])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, SPANS), pa.array(beside, BESIDES)], ["doc_id", "spans", "beside"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = pc.value_counts(pc.utf8_lower(pc.ascii_split_whitespace(batch["text"].drop_null()).flatten()))
        terms, counts = {}, words.field("counts").to_pylist()
        for word, count in zip(words.field("values").to_pylist(), counts):
            for part in TERM.findall(without_values(word, find_values(word)) if "@" in word else word):
                terms[part] = terms.get(part, 0) + count
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms)) + np.uint64(2**63)
        yield pa.RecordBatch.from_arrays([pa.array(signed(hashes)), pa.array(list(terms.values()), pa.int64())], ["term", "seen"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and spans, an array of (start, order, end, kind).

    Kinds are email, ip, card, phone, and term for words beside them that give them away: among all
    occurrences of the word, the share beside one value leaves less than one bit of uncertainty.
    Places count characters from 0, end exclusive. Null texts have none. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    scanned = materialise(texts.mapInArrow(
        _scan, "doc_id long, spans array<struct<start: int, order: int, end: int>>, beside array<struct<value: long, term: long, around: long, start: int, end: int>>"))
    together = scanned.select(F.inline("beside")).groupBy("value", "term", "around").agg(F.count("*").alias("times"))
    together = together.groupBy("value", "term").agg(F.sum("times").alias("times"), F.count("*").alias("surroundings"))
    suspects = materialise(together.where(F.col("surroundings") >= SURROUNDINGS))
    terms = suspects.select("term").distinct()
    sent = F.broadcast if terms.count() <= SENT_TERMS else lambda rows: rows
    seen = texts.mapInArrow(_count_terms, "term long, seen long").join(sent(terms), "term", "left_semi").groupBy("term").agg(F.sum("seen").alias("seen"))
    telling = suspects.join(seen, "term").where(F.log2(F.col("seen") / F.col("times")) < LEAST_BITS).select("value", "term")
    placed = scanned.where(F.size("beside") > 0).select("doc_id", F.inline("beside")).join(telling, ["value", "term"], "left_semi")
    hidden = placed.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set(F.struct("start", F.lit(4).alias("order"), "end")).alias("terms"))
    named = lambda s: F.struct(s.start.alias("start"), s.order.alias("order"), s.end.alias("end"), F.get(F.array(*map(F.lit, KINDS)), s.order).alias("kind"))
    spans = F.sort_array(F.concat("spans", F.coalesce("terms", F.array().cast("array<struct<start: int, order: int, end: int>>"))))
    return scanned.join(hidden, F.col("doc_id") == F.col("of"), "left").select("doc_id", F.transform(spans, named).alias("spans"))


def hide(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping ones the first."""
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda a, s: F.when(s.start >= a.at, F.struct(
        F.concat(a.done, F.substr(text, a.at + 1, s.start - a.at), F.lit("<"), s.kind, F.lit(">")).alias("done"), s.end.alias("at"))).otherwise(a)
    return F.aggregate(spans, begin, step, lambda a: F.concat(a.done, F.substr(text, a.at + 1)))
