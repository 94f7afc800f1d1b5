"""Toxicity of texts, scored by a grammar over their clauses.

Small finite-state transducers read the words of a clause side by side: one each for insults, words
that hint at one, threats, the person meant, negation and reported speech. They are composed into one
machine, whose last state names the pattern of the clause, such as "insult target" or "insult
negated". A pattern weighs as much as the labelled texts say, so a quoted or denied insult counts for
less only where labels bear that out. The score of a text follows from the weight of its clauses and
from how densely they stand.

Insults and hints aren't listed here but learned, as words and word beginnings that toxic texts use
more than others.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.word_columns import shingle_hashes
from salesmart.workspace import materialise

#: Labelled rows to learn from at most, chosen by a hash of their id.
TRAINING_ROWS = 10_000
#: Lengths of the word beginnings that can be learned, next to whole words.
BEGINNINGS = range(3, 11)
#: Least shares of toxic texts among those with a learned word, for an insult and for a hint.
INSULT, HINT = 0.9, 0.3
#: Share of a shorter entry's evidence with which a longer one replaces it.
AS_GOOD = 0.95
#: Words after a negation that it reaches.
NEGATION_REACH = 3

#: Weight of several clauses; and the binary logarithm of the words per clause beyond which texts count alike.
SEVERAL, SPARSEST = 1.5, 10
ANY = -100

# Words of the other classes in English, German, French and Spanish.
CLASSES = {
    "threat": "kill hurt beat shoot stab destroy töten umbringen schlagen verletzen tuer frapper blesser détruire matar golpear herir destruir",
    "target": "you your he him his she her they them du dich dir ihr euch er sie tu toi te vous il elle ils tú usted ustedes él ella ellos",
    "negation": "not no never isn aren don nicht kein keine keiner nie ne pas jamais non nunca ni",
    "report": "said says called calls wrote quoted told sagte sagt nannte schrieb dit disait appelé écrit dijo dice llamó escribió",
}
CLASS_OF = {word: name for name, words in CLASSES.items() for word in words.split()}
HITS = ("insult", "hint", "threat")

Step = Callable[[int, str], int]


def _seen(name: str) -> Step:
    """In state 1 once a word of the class was read."""
    return lambda state, word: int(state == 1 or word == name)


def _negated(state: int, word: str) -> int:
    """In state 1 once an insult or threat was read at most NEGATION_REACH words after a negation;
    before, one more than the number of words still in reach."""
    if state == 1 or (state > 1 and word in HITS):
        return 1
    return NEGATION_REACH + 1 if word == "negation" else max(state - 1, 0) if state > 2 else 0


def _reported(state: int, word: str) -> int:
    """In state 1 once an insult or threat was read after a verb of speech, which leads to state 2."""
    if state == 1 or (state == 2 and word in HITS):
        return 1
    return 2 if state == 2 or word == "report" else 0


TRANSDUCERS: dict[str, Step] = {
    "insult": _seen("insult"), "hint": _seen("hint"), "threat": _seen("threat"), "target": _seen("target"), "negated": _negated, "reported": _reported,
}


def compose(transducers: dict[str, Step]) -> tuple[list[dict[str, int]], list[str]]:
    """One machine that does the work of all: its moves by state and word class, and the pattern that
    each state stands for. State 0 is the first."""
    words = ["insult", "hint", "other", *CLASSES]
    states, moves = {(0,) * len(transducers): 0}, []
    for state in (reached := list(states)):  # grows while new states are reached
        nexts = {word: tuple(step(s, word) for s, step in zip(state, transducers.values())) for word in words}
        for found in nexts.values():
            if found not in states:
                states[found] = len(states)
                reached.append(found)
        moves.append({word: states[found] for word, found in nexts.items()})
    return moves, [" ".join(name for name, s in zip(transducers, state) if s == 1) for state in reached]


def _beginnings(words: str, length: int) -> Column:
    """The first ``length`` letters of each longer word, marked as a beginning."""
    longer = F.filter(words, lambda w: F.length(w) > length)
    return F.transform(longer, lambda w: F.concat(F.substring(w, 1, length), F.lit("*")))


def learn_insults(texts: DataFrame) -> dict[str, float]:
    """Words and word beginnings (these end in ``*``) that tell toxic from other ``texts`` (text, toxic),
    each with the share of toxic texts among those that hold it.

    Of entries that begin alike the one that tells most is kept. Near copies count once: of texts whose
    smallest hash of three words is the same, one is read. An entry must be less likely to arise by
    chance than one in the number of words looked at.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    texts = texts.select("toxic", words.alias("words")).where(F.size("words") > 0)
    least = F.coalesce(F.array_min(shingle_hashes("words", 3)), F.xxhash64("words"))
    texts = texts.select("toxic", F.array_distinct("words").alias("words"), least.alias("least")).dropDuplicates(["least", "toxic"])
    begun = [_beginnings("words", n) for n in BEGINNINGS]
    texts = materialise(texts.select("toxic", F.concat("words", *[F.array_distinct(b) for b in begun]).alias("entries")))
    share = texts.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return {}
    counts = texts.select("toxic", F.explode("entries").alias("entry")).groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
    counts = materialise(counts)
    needed, rate = math.log(counts.count()), F.col("toxic") / F.col("all")
    clean = F.col("all") - F.col("toxic")
    evidence = F.col("toxic") * F.log(rate / share) + F.when(clean > 0, clean * F.log((1 - rate) / (1 - share))).otherwise(0)
    found = counts.where((rate >= HINT) & (evidence >= needed)).select("entry", rate, evidence).collect()  # bounded by TRAINING_ROWS
    rates, evidence = ({row[0]: row[k] for row in found} for k in (1, 2))
    related = defaultdict(list)
    for entry in rates:
        for begin in _shorter(entry):
            related[begin].append(entry)
    kept, settled = {}, set()
    for entry in sorted(rates, key=lambda e: (-evidence[e], e)):
        if entry in settled or settled.intersection(_shorter(entry)) & kept.keys():
            continue
        best = max([entry, *related[entry]], key=lambda e: (evidence[e] >= AS_GOOD * evidence[entry], len(e), e))
        kept[best] = rates[best]
        settled.update([best, entry, *_shorter(best), *related[best]])
    return kept


def _shorter(entry: str) -> list[str]:
    """The beginnings that would match all that ``entry`` matches."""
    letters = entry.rstrip("*")
    return [letters[:n] + "*" for n in BEGINNINGS if n < len(letters)]


def _matcher(entries: Iterable[str]) -> str:
    return "|".join(re.escape(e[:-1]) if e.endswith("*") else re.escape(e) + r"\b" for e in entries) or "(?!)"


def _read_clauses(learned: dict[str, float]):
    insults, hints = _matcher(e for e in learned if learned[e] >= INSULT), _matcher(e for e in learned if learned[e] < INSULT)
    hit = re.compile(rf"\b(?:{insults}|{hints}|{_matcher(CLASSES['threat'].split())})")
    insult, hint = re.compile(insults), re.compile(hints)
    clause, word = re.compile(r"[^.,;:!?\n]+"), re.compile(r"[^\W\d_]+")
    moves, patterns = compose(TRANSDUCERS)

    def found(text: str) -> dict[str, int]:
        counts: dict[str, int] = {}
        start = 0
        while first := hit.search(text, start):
            begin = max(text.rfind(mark, 0, first.start()) for mark in ".,;:!?\n") + 1
            matched, state = clause.match(text, begin), 0
            for w in word.findall(matched[0]):
                state = moves[state]["insult" if insult.match(w) else "hint" if hint.match(w) else CLASS_OF.get(w, "other")]
            counts[patterns[state]] = counts.get(patterns[state], 0) + 1
            start = matched.end()
        return counts

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.map_(pa.string(), pa.int32())
        for batch in batches:
            texts = [(text or "").lower() for text in batch["text"].to_pylist()]
            counts = pa.array([list(found(text).items()) for text in texts], kind)
            sizes = pa.array([len(text.split()) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, counts], ["doc_id", "n_words", "patterns"])

    return read


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, patterns (number of clauses by pattern) and
    score, the chance from 0 to 1 that the text is toxic.

    Learns from the rows of ``labels`` (doc_id, toxic 0 or 1), at most TRAINING_ROWS of them, and looks
    at no others. An id with several labels counts as toxic if one of them says so; labels without an
    id or value are ignored. Null and empty texts, and all texts if no label is toxic, score as texts
    without any pattern. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    labels = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long")).agg(F.max("toxic").cast("int").alias("toxic"))
    labels = F.broadcast(materialise(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)))
    learned = learn_insults(docs.join(labels, "doc_id").select("text", "toxic"))
    read = materialise(docs.mapInArrow(_read_clauses(learned), "doc_id long, n_words long, patterns map<string, int>"))
    alike = lambda pattern: F.concat(F.substring_index(pattern, " ", 1), F.lit("*"))  # stands in for patterns that no labelled text has
    kinds = F.array_distinct(F.concat(F.map_keys("patterns"), F.transform(F.map_keys("patterns"), alike)))
    weights = _chances(read.join(labels, "doc_id").select("toxic", F.explode(kinds).alias("kind"), F.lit(0).alias("density")))
    weigh = _map({kind: weight for (kind, density), weight in weights.items() if density == ANY})
    weight = lambda pattern: F.coalesce(F.element_at(weigh, pattern), F.element_at(weigh, alike(pattern)), F.lit(0.0))
    each = F.transform(F.map_entries("patterns"), lambda p: F.struct(weight(p.key).alias("weight"), p.value.alias("clauses")))
    read = read.withColumn("each", each).withColumn("amount", F.aggregate("each", F.lit(0.0), lambda total, p: total + p.weight * p.clauses))
    kind = F.when(F.size("patterns") == 0, "none").otherwise(F.concat(
        F.when(F.array_max("each.weight") >= INSULT, "insults").otherwise("hints"), F.when(F.col("amount") >= SEVERAL, " several").otherwise("")
    ))
    density = F.when(kind == "none", 0).otherwise(F.least(F.floor(F.log2(F.col("n_words") / F.greatest("amount", F.lit(0.01)))), F.lit(SPARSEST))).cast("int")
    read = read.select("doc_id", "patterns", kind.alias("kind"), density.alias("density"))
    chances = _chances(read.join(labels, "doc_id"))
    table = _map({f"{kind} {density}": chance for (kind, density), chance in chances.items()})
    known = [F.element_at(table, F.concat_ws(" ", "kind", density)) for density in (F.col("density"), F.lit(ANY))]
    return read.select("doc_id", "patterns", F.coalesce(*known, F.lit(chances.get(("none", ANY), 0.0))).alias("score"))


def _map(values: dict[str, float]) -> Column:
    return F.map_from_arrays(F.array(*map(F.lit, values)).cast("array<string>"), F.array(*map(F.lit, values.values())).cast("array<double>"))


def _chances(rows: DataFrame) -> dict[tuple[str, int], float]:
    """Share of toxic ``rows`` (toxic, kind, density) by kind, under the density ANY, and by kind and density.
    Each share leans to that of the larger group as much as one more row would make it."""
    seen = rows.groupBy("kind", "density").agg(F.sum("toxic"), F.count("*")).collect()  # kinds and densities are few
    share = sum(row[2] for row in seen) / max(1, sum(row[3] for row in seen))
    chances = {}
    for kind in {row.kind for row in seen}:
        own = [row for row in seen if row.kind == kind]
        whole = (sum(row[2] for row in own) + share) / (sum(row[3] for row in own) + 1)
        chances |= {(kind, ANY): whole} | {(kind, row.density): (row[2] + whole) / (row[3] + 1) for row in own}
    return chances
