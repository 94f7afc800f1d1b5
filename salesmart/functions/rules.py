"""Ordered labelling rules: the first condition that holds gives the label.

A NULL condition counts as false, so NULL inputs fall through to the default label.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Café establishment types, in rule order, and the fallback.
COFFEE_STAND = "Coffee Stand / To Go"
COWORKING = "Co-working Friendly"
LARGE_CAFE = "Large Cafe"
STANDARD_CAFE = "Standard Cafe"

# Menu price bands.
BUDGET = "Budget"
STANDARD = "Standard"
PREMIUM = "Premium"

# Portuguese day periods by hour of day, and the label for hours 0-5 or an unknown hour.
DAY_PERIODS = [(6, 11, "Manhã"), (12, 14, "Almoço"), (15, 18, "Tarde"), (19, 23, "Noite")]
OUTSIDE_HOURS = "Fora do horário"


def classify(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """``CASE WHEN c1 THEN l1 WHEN c2 THEN l2 ... ELSE default END``."""
    if not rules:
        return F.lit(default)
    expr = None
    for condition, label in rules:
        expr = F.when(condition, label) if expr is None else expr.when(condition, label)
    return expr.otherwise(default)


def _unknown(value: Column, null_label: str | None) -> list[tuple[Column, str]]:
    return [] if null_label is None else [(value.isNull(), null_label)]


def establishment_type(
    avg_seats: Column,
    has_wifi: Column,
    has_sockets: Column,
    small_below: int = 10,
    large_above: int = 40,
    null_label: str | None = None,
) -> Column:
    """Café type from average seats and amenities; bounds are strict and a NULL flag is not true.
    Unknown seats get ``null_label`` if given."""
    large = avg_seats > large_above
    return classify(
        [
            *_unknown(avg_seats, null_label),
            (avg_seats < small_below, COFFEE_STAND),
            (large & F.coalesce(has_wifi, F.lit(False)) & F.coalesce(has_sockets, F.lit(False)), COWORKING),
            (large, LARGE_CAFE),
        ],
        STANDARD_CAFE,
    )


def price_category(price: Column, budget_below: float = 10, premium_above: float = 20, null_label: str | None = None) -> Column:
    """``Budget`` below 10, ``Standard`` from 10 to 20 inclusive, otherwise ``Premium``. NULL
    gets ``null_label`` if given, else ``Premium``."""
    return classify(
        [*_unknown(price, null_label), (price < budget_below, BUDGET), (price.between(budget_below, premium_above), STANDARD)],
        PREMIUM,
    )


def day_period(hour: Column, null_label: str | None = None) -> Column:
    """Portuguese label of an hour of day 0-23. An unknown hour gets ``null_label`` if given."""
    return classify([*_unknown(hour, null_label), *((hour.between(lo, hi), label) for lo, hi, label in DAY_PERIODS)], OUTSIDE_HOURS)
