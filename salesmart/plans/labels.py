"""How rows spread over the labels of a rule, and over those with missing values labelled apart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_counts(df: DataFrame, rule: str, default: Column, marked: Column) -> DataFrame:
    """rule, label, rows_default and rows_marked: the rows that get each label from ``default`` and
    from ``marked``, 0 where only the other one gives it."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    choice = lambda label, by_default, when_marked: F.struct(label.alias("label"), by_default.alias("rows_default"), when_marked.alias("rows_marked"))
    labels = df.select(F.inline(F.array(choice(default, one, none), choice(marked, none, one))))
    return labels.groupBy(F.lit(rule).alias("rule"), "label").agg(F.sum("rows_default").alias("rows_default"), F.sum("rows_marked").alias("rows_marked"))
