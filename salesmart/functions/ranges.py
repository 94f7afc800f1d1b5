"""Seat ranges such as ``20-30``, ``0 - 10`` or ``50+`` turned into bounds and a midpoint."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.casts import checked

# The upper bound written for an open range such as "50+".
OPEN_RANGE_MAX = 50


def normalize_range(col: Column, open_max: int = OPEN_RANGE_MAX) -> Column:
    """Remove white space around every ASCII hyphen, then write a final ``+`` as ``-<open_max>``.

    The text is not trimmed otherwise: a leading or trailing space away from a hyphen stays.
    """
    no_gaps = F.regexp_replace(col, r"\s*-\s*", "-")
    return F.regexp_replace(no_gaps, r"\+\z", f"-{open_max}")


def range_bounds(normalised: Column) -> tuple[Column, Column]:
    """(lower, upper) bounds as int: the leading digits, and the digits after a hyphen that end the
    text, else the lower bound. A bound too large for an int is NULL, and so is the lower one when
    the text does not start with a digit."""
    lower = (F.regexp_extract(normalised, r"^([0-9]+)", 1)).try_cast("int")
    last = F.regexp_extract(normalised, r"-([0-9]+)\z", 1)
    upper = F.when(last != "", last.try_cast("int")).otherwise(lower)
    return lower, upper


def range_midpoint(lower: Column, upper: Column) -> Column:
    """(lower + upper) / 2 truncated to int, added in 64 bits so it cannot overflow."""
    total = lower.cast("bigint") + upper.cast("bigint")
    return (total / 2).cast("bigint").cast("int")


def parse_range(
    df: DataFrame,
    column: str = "seats",
    prefix: str = "seats",
    open_max: int = OPEN_RANGE_MAX,
    strict: bool = False,
) -> DataFrame:
    """Rewrite ``column`` in normalised form and append ``min_<prefix>``, ``max_<prefix>`` and
    ``avg_<prefix>`` (ints). Each step sees the previous step's output. With ``strict`` a
    present text without both bounds raises."""
    df = df.withColumn(column, normalize_range(df[column], open_max))
    lower, upper = range_bounds(df[column])
    lower, upper = (checked(df[column], bound, "range", strict) for bound in (lower, upper))
    df = df.withColumns({f"min_{prefix}": lower, f"max_{prefix}": upper})
    return df.withColumn(f"avg_{prefix}", range_midpoint(df[f"min_{prefix}"], df[f"max_{prefix}"]))
