"""Quality rules: plain counts of a text, and how far its letters and words are from its language.

A document's histograms of character classes and of its language's most common words are compared
with the usual ones of the language by Jensen-Shannon distance. Menus, tables, code dumps and word
salad lie far away from prose. Short texts are too noisy to be judged that way.

What is usual is the mean over the language's sources, and in each source the mean over its documents.
So neither a long text nor a source with many documents decides it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.word_columns import shingle_hashes, words_of
from salesmart.workspace import materialise

#: The most common words of each language, by its code.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
}
#: Distances above which a document counts as unlike its language, from 0 (equal) to 1.
MOST_CHARACTERS, MOST_WORDS = 0.3, 0.5
#: Fewest words for the comparison of characters, and of common words.
LEAST_CHARACTERS, LEAST_WORDS = 50, 100
WINDOW = 5


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang, source) without the text but with its counts and histograms."""
    source = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("lang"), source.alias("source"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", words_of(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    known = F.create_map(*[F.lit(x) for lang, words in COMMON_WORDS.items() for x in (lang, words)])
    every = sorted({word for words in COMMON_WORDS.values() for word in words})
    rows = rows.select(
        "doc_id", "lang", "source", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length("text").cast("long").alias("chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"[A-Z]")).alias("capitals"),
        F.regexp_count("text", F.lit(r"[0-9]")).alias("digits"),
        F.regexp_count("text", F.lit(r"""[.,;:!?'"()/_=+-]""")).alias("marks"),
        lines.alias("lines"),
        shingle_hashes("words", WINDOW).alias("hashes"),
        F.filter("words", lambda w: w.isin(every)).alias("common"),
    )
    placed = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.select(
        "*",
        F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), placed).alias("placed"),
        F.coalesce(F.try_element_at(known, F.col("lang")), F.array().cast("array<string>")).alias("listed"),
    )
    again = F.filter("placed", lambda x, k: F.coalesce(x.h == F.get("placed", k - 1).h, F.lit(False)) | F.coalesce(x.h == F.get("placed", k + 1).h, F.lit(False)))
    rows = rows.withColumn("again", F.sort_array(F.transform(again, lambda x: x.i)))
    reach = F.transform("again", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("again", k + 1) - at, F.lit(WINDOW))))
    found = F.transform("listed", lambda word: F.size(F.filter("common", lambda w: w == word)).cast("double"))
    classes = [F.col("chars") - F.col("word_chars"), F.col("capitals"), F.col("digits"), F.col("marks"), F.col("n_symbols")]
    rest = F.col("chars") - sum(classes[1:], classes[0])
    return rows.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(reach, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array(*[c.cast("double") for c in [*classes, rest]]).alias("characters"),
        found.alias("found"),
    ).select("*", F.concat("found", F.array(F.col("n_words") - F.aggregate("found", F.lit(0.0), lambda a, x: a + x))).alias("vocabulary")).drop("found")


def jensen_shannon(left: str, right: str) -> Column:
    """Jensen-Shannon distance of two histograms, 0 to 1; null if either is empty."""
    total = lambda column: F.aggregate(column, F.lit(0.0), lambda a, x: a + x)
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    share = lambda x, column: F.coalesce(F.try_divide(x, F.col(f"{column}_total")), F.lit(0.0))
    shares = F.zip_with(left, right, lambda x, y: F.struct(share(x, left).alias("p"), share(y, right).alias("q")))
    terms = F.transform(shares, lambda x: (part(x.p, (x.p + x.q) / 2) + part(x.q, (x.p + x.q) / 2)) / 2)
    return F.when((F.col(f"{left}_total") > 0) & (F.col(f"{right}_total") > 0), F.sqrt(F.greatest(total(terms), F.lit(0.0))))


def usual_shares(counts: DataFrame) -> DataFrame:
    """Per language the mean shares of character classes and common words, each over the documents
    long enough to be compared by them. Decimals make the means independent of the order of rows."""
    sizes = {"characters": (6, LEAST_CHARACTERS), "vocabulary": (max(map(len, COMMON_WORDS.values())) + 1, LEAST_WORDS)}
    total = lambda column: F.aggregate(column, F.lit(0.0), lambda a, x: a + x)
    share = lambda column, k: F.try_divide(F.get(column, F.lit(k)), F.col(f"{column}_total")).cast("decimal(18,15)")
    means = lambda value: [F.array(*[F.avg(value(column, k)) for k in range(size)]).alias(column) for column, (size, _) in sizes.items()]
    totals = {f"{column}_total": F.when(F.col("n_words") >= least, total(column)) for column, (_, least) in sizes.items()}
    by_source = counts.withColumns(totals).groupBy("lang", "source").agg(*means(share))
    usual = by_source.groupBy("lang").agg(*means(lambda column, k: F.get(column, F.lit(k))))
    return usual.select("lang", *[F.col(column).cast("array<double>").alias(f"usual_{column}") for column in sizes])


def judge_quality(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang and, if there is one, source): counts, distances and the verdict.

    n_words, word_chars (characters in words), n_symbols (any of #*$%&|<>), n_dup_lines (lines with
    a word that equal an earlier line) and n_repeat_words (words in runs of five that occur twice
    or more). base_failed: fewer than 10 words, or more than a fifth of the words repeat. kept:
    not base_failed, and neither distance to the language exceeds its limit. Null texts count as
    empty; rows without a language are compared with each other. Other columns are ignored.
    """
    counts = materialise(text_counts(docs))
    judged = counts.join(usual_shares(counts), "lang", "left")
    total = lambda column: F.aggregate(column, F.lit(0.0), lambda a, x: a + F.coalesce(x, F.lit(0.0)))
    for column in ("characters", "vocabulary", "usual_characters", "usual_vocabulary"):
        judged = judged.withColumn(f"{column}_total", total(column))
    judged = judged.withColumns({
        "character_distance": F.when(F.col("n_words") >= LEAST_CHARACTERS, jensen_shannon("characters", "usual_characters")),
        "word_distance": F.when((F.col("n_words") >= LEAST_WORDS) & (F.size("vocabulary") > 1), jensen_shannon("vocabulary", "usual_vocabulary")),
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    })
    unlike = (F.coalesce("character_distance", F.lit(0.0)) > MOST_CHARACTERS) | (F.coalesce("word_distance", F.lit(0.0)) > MOST_WORDS)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~unlike).alias("kept"), "character_distance", "word_distance",
    )
