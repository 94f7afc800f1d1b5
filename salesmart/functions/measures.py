"""Money measures.

Per-row measures stay double, as the catalogue and order data are double. ``round`` on a double
rounds half-up on the shortest decimal text of the value, so 1.005 becomes 1.01. Sums that a
report calls exact go through decimals and are rounded once at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to add money exactly: 10 fractional digits cover the shortest text of any
# amount with cents or fractions of cents; 28 digits leave room for sums of billions of rows.
EXACT_MONEY = "decimal(28,10)"


def round_money(col: Column, places: int = 2) -> Column:
    """Round half-up to ``places`` decimals, keeping the column's numeric type family."""
    return F.round(col, places)


def gross_margin(price: Column, cost: Column) -> Column:
    """price - cost, rounded to cents."""
    return round_money(price - cost)


def margin_percentage(price: Column, cost: Column) -> Column:
    """(price - cost) / price * 100 from the unrounded difference, rounded to 2 places;
    NULL for a zero price."""
    return round_money(F.try_divide(price - cost, price) * F.lit(100))


def line_total(quantity: Column, unit_price: Column) -> Column:
    """quantity * unit price in double, rounded to cents."""
    return round_money(quantity * unit_price)


def exact_sum(col: Column) -> Column:
    """Aggregate: exact decimal sum of the non-null values (NULL when none)."""
    return F.sum(col.cast(EXACT_MONEY))


def exact_money_total(col: Column, places: int = 2) -> Column:
    """Aggregate: exact sum rounded half-up to ``places`` and returned as double."""
    return F.round(exact_sum(col), places).cast("double")
