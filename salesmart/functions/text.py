"""Text cleaning and projection."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs, no-break and inner spaces stay."""
    return F.trim(col)


def trim_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Strip outer spaces from the listed columns in place.

    Names are matched case-sensitively against ``df.columns``; names the table lacks are
    skipped, so one list can serve tables with different layouts. Idempotent.
    """
    present = [n for n in dict.fromkeys(names) if n in df.columns]
    if not present:
        return df
    return df.withColumns({n: strip_spaces(df[n]) for n in present})


def project_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep exactly the named columns, in the given order; rows are untouched."""
    return df.select(*[df[n] for n in names])
