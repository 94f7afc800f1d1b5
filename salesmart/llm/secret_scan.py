"""Secrets in texts: known forms, and strings that look randomly made.

Known forms are found by pattern. For any other long token a battery of tests decides: its encoding
is inferred from its characters, which must then be evenly used (chi-squared), without correlation
between neighbours, and must change between lower case, upper case and digits far more often than
written words do (runs). The chance that a written word changes that often is bounded from its
length, and the share of false finds among all finds is controlled per length over the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.workspace import materialise

#: Known forms: pattern, the group whose length counts, and its least length. Longer matches are
#: taken whole before the length is checked, so a match that is too short is dropped, not retried.
FORMS = {
    "assign": (r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: The same forms where short matches can be skipped at once without changing the others.
QUICK = {"assign": FORMS["assign"][0], "access": r"AKIA[A-Z0-9]{16,}+", "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+"}
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Highest share of false finds among random strings found.
FALSE_FINDS = 0.01
#: Share of neighbouring characters that change class in written tokens such as camelCase names.
WRITTEN_CHANGES = 0.2
#: Highest normal score of the chi-squared and correlation tests for a string to count as random.
UNEVEN = 3.5
#: Lengths are controlled in classes of powers of two from 16 up to this exponent, longer ones together.
LAST_CLASS = 10


def located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` as (start, end, match), counted in characters, end exclusive.

    The text between the matches gives their places."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern)
    step = lambda done, pair: F.named_struct(
        F.lit("at"), done.at + F.length(pair.gap) + F.length(pair.match),
        F.lit("found"), F.concat(done.found, F.array(F.struct(
            (done.at + F.length(pair.gap)).alias("start"), (done.at + F.length(pair.gap) + F.length(pair.match)).alias("end"), pair.match.alias("match")))),
    )
    none = F.array().cast("array<struct<start: int, end: int, match: string>>")
    begin = F.named_struct(F.lit("at"), F.lit(0), F.lit("found"), none)
    pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    return F.when(text.rlike(pattern), F.aggregate(pairs, begin, step, lambda done: done.found)).otherwise(none)


def _tested(found: Column) -> Column:
    """(start, end, log_chance, random) of a token; log_chance bounds the logarithm of the chance
    that a written token changes class so often."""
    token = found.match
    length = F.length(token).cast("double")
    chars = F.split(token, "")
    size = F.when(token.rlike("^[0-9a-fA-F]+$"), 16.0).when(token.rlike("^[A-Z2-7]+=*$"), 32.0).otherwise(64.0)
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda a, c: a + F.pow(length - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
    uneven = (size * squares / length - length - (size - 1)) / F.sqrt(2 * (size - 1) * (length - 1) / length)
    total = lambda array: F.aggregate(array, F.lit(0.0), lambda a, x: a + x)
    codes = F.transform(chars, lambda c: F.ascii(c).cast("double"))
    mean = total(codes) / length
    variance = total(F.transform(codes, lambda c: c * c)) / length - mean * mean
    products = total(F.transform(codes, lambda c, i: c * F.coalesce(F.get(codes, i + 1), F.get(codes, F.lit(0))))) / length
    serial = F.abs(F.coalesce(F.try_divide(products - mean * mean, variance), F.lit(1.0))) * F.sqrt(length)
    runs = F.length(F.regexp_replace(token, "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+", ".")) - 1
    share = F.least(runs / (length - 1), F.lit(0.999999))
    excess = share * F.log(share / WRITTEN_CHANGES) + (1 - share) * F.log((1 - share) / (1 - WRITTEN_CHANGES))
    chance = F.when(share > WRITTEN_CHANGES, -(length - 1) * excess).otherwise(0.0)
    return F.struct(found.start.alias("start"), found.end.alias("end"), chance.alias("log_chance"), ((uneven < UNEVEN) & (serial < UNEVEN)).alias("random"))


def _length_class(token: Column) -> Column:
    return F.least(F.floor(F.log2((token.end - token.start).cast("double"))), F.lit(LAST_CLASS)).cast("int")


def _limits(scanned: DataFrame) -> dict[int, float]:
    """Per length class the highest log_chance that keeps false finds under their share.

    The chances are counted in steps of a tenth, so only a short table of counts is ranked."""
    tokens = scanned.select(F.explode("tokens").alias("token"))
    steps = tokens.groupBy(_length_class(F.col("token")).alias("class"), F.greatest(F.ceil(F.col("token.log_chance") * 10), F.lit(-2000)).alias("step")).agg(
        F.count("*").alias("tokens"))
    ranked = steps.selectExpr(
        "class", "step / 10 AS log_chance", "sum(tokens) OVER (PARTITION BY class) AS all_tokens", "sum(tokens) OVER (PARTITION BY class ORDER BY step) AS upto")
    passing = ranked.where(F.col("log_chance") + F.log("all_tokens") <= F.log(F.col("upto") * FALSE_FINDS))
    return {row["class"]: row["limit"] for row in passing.groupBy("class").agg(F.max("log_chance").cast("double").alias("limit")).collect()}


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and spans, an array of (start, order, end, kind).

    Kinds are assign (a value given to a password, token or key), access (an access key id), hex (24
    hexadecimal digits or more) and random (a token that passes the tests). Places count characters
    from 0, end exclusive. Spans of one kind never overlap. Null texts have none. Other columns are
    ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id", *[located(F.col("text"), QUICK[kind]).alias(kind) for kind in FORMS], located(F.col("text"), TOKEN).alias("tokens")
    )
    pattern, group, least = FORMS["assign"]
    rows = rows.withColumn("assign", F.filter("assign", lambda m: F.length(F.regexp_extract(m.match, pattern, group)) >= least))
    span = lambda kind, order: F.transform(kind, lambda m: F.struct(m.start.alias("start"), F.lit(order).alias("order"), m.end.alias("end"), F.lit(kind).alias("kind")))
    scanned = materialise(rows.select(
        "doc_id", F.concat(*[span(kind, k) for k, kind in enumerate(FORMS)]).alias("known"), F.transform("tokens", _tested).alias("tokens")))
    limits = _limits(scanned)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.lit(None).cast("map<int,double>")
    passed = F.filter("tokens", lambda t: t.random & F.coalesce(F.ceil(t.log_chance * 10) / 10 <= F.try_element_at(limit, _length_class(t)), F.lit(False)))
    random = F.transform(passed, lambda t: F.struct(t.start.alias("start"), F.lit(len(FORMS)).alias("order"), t.end.alias("end"), F.lit("random").alias("kind")))
    return scanned.select("doc_id", F.sort_array(F.concat("known", random)).alias("spans"))

