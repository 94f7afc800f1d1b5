"""Hourly demand forecast per café.

The forecast for each hour of the coming week is the café's mean order count in the same
weekday and hour over the ``weeks`` weeks up to its own latest order (a seasonal average, the usual
baseline for strongly weekly demand). Everything is grouped per (café, weekday, hour); the week
to forecast is generated per café with ``sequence``, so no step gathers a café's history into one
task and no cross join is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.casts import to_timestamp

HOURS_PER_WEEK = 168


def hourly_counts(orders: DataFrame) -> DataFrame:
    """Orders per (café, hour) over current orders with a parsed time and a café."""
    o = orders.select("establishment_id", to_timestamp(F.col("created_at")).alias("ts"))
    o = o.where(F.col("ts").isNotNull() & F.col("establishment_id").isNotNull())
    return o.groupBy("establishment_id", F.date_trunc("hour", "ts").alias("hour_start")).agg(F.count(F.lit(1)).alias("orders"))


def demand_forecast(orders: DataFrame, weeks: int = 8, horizon_start=None) -> DataFrame:
    """Expected orders per café for each of the ``HOURS_PER_WEEK`` hours from ``horizon_start``
    (default: the hour after the latest order). Every café with a dated order before then has a
    forecast; hours without orders in a slot count as zero. history_weeks is the number of weeks
    that the café's means cover, fewer than ``weeks`` for a young café."""
    counts = hourly_counts(orders)
    if horizon_start is None:
        start = F.lit(counts.agg(F.max("hour_start")).first()[0]).cast("timestamp") + F.expr("INTERVAL 1 HOUR")
    else:
        start = F.lit(horizon_start)
    counts = counts.where(F.col("hour_start") < start)
    active = (F.unix_seconds(F.max("hour_start")) - F.unix_seconds(F.min("hour_start"))) / F.lit(HOURS_PER_WEEK * 3600)
    cafes = counts.groupBy("establishment_id").agg(
        F.max("hour_start").alias("_last"), F.least(F.lit(weeks), F.floor(active).cast("int") + 1).alias("history_weeks")
    )
    recent = counts.join(cafes, "establishment_id").where(F.col("hour_start") > F.col("_last") - F.make_interval(weeks=F.lit(weeks)))
    profile = recent.groupBy("establishment_id", F.dayofweek("hour_start").alias("_dow"), F.hour("hour_start").alias("_hod")).agg(
        (F.sum("orders") / F.max("history_weeks")).alias("expected_orders")
    )
    week = cafes.select(
        "establishment_id",
        "history_weeks",
        F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("_i"),
    ).withColumn("forecast_hour", start + F.make_interval(hours=F.col("_i")))
    week = week.withColumns({"_dow": F.dayofweek("forecast_hour"), "_hod": F.hour("forecast_hour")})
    joined = week.join(profile, ["establishment_id", "_dow", "_hod"], "left")
    return joined.select(
        "establishment_id",
        "forecast_hour",
        F.date_format("forecast_hour", "EEEE").alias("day_of_week"),
        F.col("_hod").alias("order_hour"),
        F.coalesce(F.col("expected_orders"), F.lit(0.0)).alias("expected_orders"),
        "history_weeks",
    )
