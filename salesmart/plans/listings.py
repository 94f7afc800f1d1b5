"""Changes between consecutive listings of the same café."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.plans.catalog import CAFES_TABLE_COLUMNS, cafes_table


def cafe_listing_changes(raw_cafes: DataFrame) -> DataFrame:
    """For every listing with an earlier listing of the same id (ordered by ``_c0`` as an
    integer): the previous ``_c0`` and the names of the enriched columns whose values changed
    (NULL equal to NULL), in column order."""
    enriched = cafes_table(raw_cafes)
    compared = [c for c in CAFES_TABLE_COLUMNS if c not in ("_c0", "id")]
    w = Window.partitionBy("id").orderBy(F.col("_c0").cast("decimal(38,0)"))
    prev = enriched.select(
        "id",
        "_c0",
        F.lag("_c0").over(w).alias("previous_c0"),
        F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in compared]).alias("_changes"),
    )
    return prev.where(F.col("previous_c0").isNotNull()).select(
        "id", "_c0", "previous_c0", F.filter("_changes", lambda x: x.isNotNull()).alias("changed")
    )
