"""Typing rules for raw text.

Bad values become NULL by default whatever the session's ANSI setting, because every rule uses
a ``try_`` form. With ``strict=True`` a present value that fails to type raises instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A clock time written as H:mm directly followed by a zone, e.g. "07:15Z" or "07:15 UTC":
# seconds are added so the built-in parser accepts the zone.
_HOUR_MINUTE_BEFORE_ZONE = r"([T ][0-9]{1,2}:[0-9]{2})(?=\s*(?:[Zz]|[+-][0-9]|[A-Za-z]))"

# The order time forms accepted: a year, month or date, then a clock time with its zone if any.
_TIME_TEXT = (
    r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([T ][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]*)?)?"
    r"( *([Zz]|[+-][0-9].*|[A-Za-z].*))?)?)?)?$"
)


def checked(raw: Column, typed: Column, what: str, strict: bool) -> Column:
    """``typed``, or with ``strict`` an error where ``raw`` is present and ``typed`` is not."""
    if not strict:
        return typed
    return F.when(raw.isNotNull() & typed.isNull(), F.raise_error(F.concat(F.lit(f"cannot read as {what}: "), raw))).otherwise(typed)


def to_boolean(col: Column, strict: bool = False) -> Column:
    """Flag text as boolean: ignoring outer white space and case, ``1 t true y yes`` are true,
    ``0 f false n no`` are false, anything else is NULL."""
    return checked(col, col.try_cast("boolean"), "boolean", strict)


def to_double(col: Column, strict: bool = False) -> Column:
    """Decimal text as its nearest double; ``3,5``, ``n/a``, ``NaN`` or empty text give NULL."""
    typed = F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))
    return checked(col, typed, "double", strict)


def to_timestamp(col: Column, strict: bool = False) -> Column:
    """Order time text as a timestamp in the session time zone. White space around it is ignored.

    Accepts ``yyyy[-M[-d]]`` optionally followed by a space or ``T`` and ``H:mm[:ss[.fraction]]``,
    optionally followed by a zone offset or name, which is converted. Other text is NULL.
    """
    normalised = F.regexp_replace(F.regexp_replace(col, r"^\s+|\s+$", ""), _HOUR_MINUTE_BEFORE_ZONE, "$1:00")
    typed = F.when(normalised.rlike(_TIME_TEXT), normalised.try_cast("timestamp"))
    return checked(col, typed, "timestamp", strict)


def cast_booleans(df: DataFrame, names: Iterable[str], strict: bool = False) -> DataFrame:
    """Turn the listed flag columns into booleans in place; absent names are skipped."""
    present = [n for n in dict.fromkeys(names) if n in df.columns]
    if not present:
        return df
    return df.withColumns({n: to_boolean(df[n], strict) for n in present})


def cast_doubles(df: DataFrame, names: Iterable[str] = ("price", "cost"), strict: bool = False) -> DataFrame:
    """Read the listed decimal text columns as double in place; absent names are skipped."""
    present = [n for n in dict.fromkeys(names) if n in df.columns]
    if not present:
        return df
    return df.withColumns({n: to_double(df[n], strict) for n in present})


def parse_timestamp(df: DataFrame, column: str = "created_at", strict: bool = False) -> DataFrame:
    """Parse the order time text column in place."""
    return df.withColumn(column, to_timestamp(df[column], strict))
