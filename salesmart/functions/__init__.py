"""Column rules: each takes and returns a ``Column`` or a ``DataFrame`` and uses built-in
Spark expressions only, so every rule stays inside whole-stage code generation."""

from salesmart.functions.calendar import calendar_columns, calendar_parts
from salesmart.functions.casts import (
    cast_booleans,
    cast_doubles,
    parse_timestamp,
    to_boolean,
    to_double,
    to_timestamp,
)
from salesmart.functions.measures import (
    exact_money_total,
    exact_sum,
    gross_margin,
    line_total,
    margin_percentage,
    round_money,
)
from salesmart.functions.ranges import normalize_range, parse_range, range_bounds, range_midpoint
from salesmart.functions.rules import classify, day_period, establishment_type, price_category
from salesmart.functions.text import project_columns, strip_spaces, trim_columns

__all__ = [
    "calendar_columns", "calendar_parts", "cast_booleans", "cast_doubles", "parse_timestamp",
    "to_boolean", "to_double", "to_timestamp", "exact_money_total", "exact_sum", "gross_margin", "line_total",
    "margin_percentage", "round_money", "normalize_range", "parse_range", "range_bounds",
    "range_midpoint", "classify", "day_period", "establishment_type", "price_category",
    "project_columns", "strip_spaces", "trim_columns",
]
