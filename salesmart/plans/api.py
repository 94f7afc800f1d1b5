"""Reports over the log of order API calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.casts import to_timestamp
from salesmart.functions.measures import exact_money_total
from salesmart.operators.latest import earliest_by_key
from salesmart.sources.envelopes import accept_repeated_keys, body_status, envelope_orders

ENVELOPE_ORDER_COLUMNS = ["response_id", "requested_at", "created_at", "establishment_id", "id", "payment_method", "total_amount"]


def response_status_hourly(responses: DataFrame) -> DataFrame:
    """API calls and calls with an error per (hour, status); a NULL status is its own group."""
    return responses.groupBy(F.date_trunc("hour", "requested_at").alias("hour_start"), "status").agg(
        F.count(F.lit(1)).alias("responses"), F.count("error").alias("errors")
    )


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Successful calls whose body holds neither an order object nor an items list, with why."""
    ok = accept_repeated_keys(responses).where(F.col("status") == 200)
    return ok.select("response_id", "requested_at", "body", body_status(F.col("body")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def first_envelope_orders(responses: DataFrame) -> DataFrame:
    """One order per non-null order id, from its earliest response (smallest response_id)."""
    orders = envelope_orders(responses).where(F.col("id").isNotNull())
    return earliest_by_key(orders, ["id"], F.col("response_id"), ENVELOPE_ORDER_COLUMNS)


def ingest_lag(responses: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per fetch day: orders first fetched that day, how many arrived more than an hour after
    their order time, the greatest and the lower-median lag in whole seconds."""
    orders = first_envelope_orders(responses).withColumn("_ts", to_timestamp(F.col("created_at")))
    orders = orders.where(F.col("_ts").isNotNull())
    micros = F.unix_micros("requested_at") - F.unix_micros("_ts")
    lagged = orders.select(
        F.date_format("requested_at", "yyyy-MM-dd").alias("fetch_date"),
        (micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )
    return lagged.groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("lag_seconds") > late_after_seconds, 1)).alias("late_orders"),
        F.max("lag_seconds").alias("max_lag_seconds"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_seconds)").cast("bigint").alias("median_lag_seconds"),
    )


def replayed_envelopes(responses: DataFrame) -> DataFrame:
    """Order ids returned by two or more responses, with the first and last fetch."""
    orders = envelope_orders(responses).where(F.col("id").isNotNull())
    per_id = orders.groupBy("id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min("response_id").alias("first_response_id"),
        F.max("response_id").alias("last_response_id"),
        F.min_by("requested_at", "response_id").alias("first_requested_at"),
        F.max_by("requested_at", "response_id").alias("last_requested_at"),
    )
    return per_id.where(F.col("responses") >= 2)


def revenue_at_close(responses: DataFrame) -> DataFrame:
    """Per order date: orders and exact revenue that had been fetched by the end of that day, the final
    figures, and when they last changed. Each order counts from its earliest response."""
    orders = first_envelope_orders(responses).withColumn("_day", to_timestamp(F.col("created_at")).cast("date")).where("_day is not null")
    known = F.col("requested_at") < F.date_add("_day", 1).cast("timestamp")
    revenue = lambda amount: F.coalesce(exact_money_total(amount), F.lit(0.0))
    return orders.groupBy(F.date_format("_day", "yyyy-MM-dd").alias("order_date")).agg(
        F.count(F.when(known, 1)).alias("orders_at_close"), revenue(F.when(known, F.col("total_amount"))).alias("revenue_at_close"),
        F.count("*").alias("orders_final"), revenue(F.col("total_amount")).alias("revenue_final"), F.max("requested_at").alias("final_at"),
    )
