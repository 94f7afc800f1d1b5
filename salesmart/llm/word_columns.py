"""Words and word shingles of a text as Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Array of the words: runs of characters other than the space and control characters 9 to 13."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def shingle_hashes(words: str, length: int) -> Column:
    """Hash of each run of ``length`` words, in order, from the array column ``words``."""
    count = F.size(words) - (length - 1)
    return F.when(
        count > 0,
        F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)])),
    ).otherwise(F.array().cast("array<long>"))
