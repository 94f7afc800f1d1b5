"""Streams over the landing folder of raw API responses.

Responses are landed as JSON lines (``sinks.land_json``) before anything parses them; each run
reads the files that are new since the last run (``trigger(availableNow=True)``), and the
checkpoint folder remembers which files were read, so a restart neither loses nor repeats a
response. Landing runs write their files in fetch order, so batches follow ``requested_at``.

Order ids repeat when the API returns an order again. The fact loads keep the earliest response
of each id (within a batch by ``response_id``, across batches because earlier batches come
first) and append only ids the fact lacks. Order totals are counted from such a fact as well, so a
replay is recognised however late it comes, and no stream keeps state that grows with the orders.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.casts import to_timestamp
from salesmart.functions.measures import EXACT_MONEY, line_total
from salesmart.plans.catalog import orders_table
from salesmart.schemas import API_RESPONSE_SCHEMA
from salesmart.sinks.files import parquet_keyed_append
from salesmart.sources.envelopes import envelope_items, envelope_orders


def read_response_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed responses as a stream of rows with the API response schema."""
    reader = spark.readStream.schema(API_RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(landing_dir)


def run_until_drained(query_builder: Callable[[], StreamingQuery]) -> None:
    """Start a query that reads everything available, wait until it stops, and raise its error."""
    query = query_builder()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _load_batch(orders_path: str, items_path: str) -> Callable[[DataFrame, int], None]:
    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        orders = envelope_orders(batch).where(F.col("id").isNotNull())
        enriched = orders_table(orders.drop("requested_at")).withColumnRenamed("response_id", "_response_id")
        parquet_keyed_append(enriched, orders_path, "id", F.col("_response_id"), keep="first", drop=("_response_id",))
        items = envelope_items(batch, keep=("response_id",)).where(F.col("id").isNotNull())
        items = items.withColumn("total_price", line_total(F.col("quantity"), F.col("unit_price")))
        order = F.struct(F.col("response_id"), F.col("item_index"))
        parquet_keyed_append(items, items_path, "id", order, keep="first", drop=("response_id", "item_index"))
        batch.unpersist()

    return load


def load_incremental(spark: SparkSession, landing_dir: str, checkpoint_dir: str, orders_path: str, items_path: str) -> None:
    """Drain the responses landed since the last run into the order and item facts (Parquet).

    Each batch appends its orders, enriched as ``orders_table``, and its items with line totals;
    both appends skip ids already stored, so a batch replayed after a crash between the two
    appends adds only what is missing."""
    stream = read_response_stream(spark, landing_dir)
    run_until_drained(
        lambda: stream.writeStream.foreachBatch(_load_batch(orders_path, items_path))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def count_orders(spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str) -> None:
    """Drain the responses landed since the last run into totals per café and hour of order time.

    ``out_dir/orders`` holds each counted order once, from its earliest response, with the batch that
    added it. ``out_dir/totals`` has a folder per batch, which a repeated batch writes again, so a
    restart changes nothing. The checkpoint and ``out_dir`` belong together."""

    def count(batch: DataFrame, batch_id: int) -> None:
        orders = envelope_orders(batch).select(
            "id", "establishment_id", "created_at", "total_amount", "response_id", F.lit(batch_id).cast("bigint").alias("added_by")
        )
        parquet_keyed_append(orders, f"{out_dir}/orders", "id", F.col("response_id"), keep="first")
        added = batch.sparkSession.read.parquet(f"{out_dir}/orders").where(F.col("added_by") == batch_id)
        hour = F.date_trunc("hour", to_timestamp(F.col("created_at"))).alias("window_start")
        totals = added.groupBy("establishment_id", hour).agg(
            F.count(F.lit(1)).alias("orders"), F.sum(F.col("total_amount").cast(EXACT_MONEY)).alias("exact"), F.max("id").alias("last_order_id")
        )
        totals.write.mode("overwrite").parquet(f"{out_dir}/totals/added_by={batch_id}")

    stream = read_response_stream(spark, landing_dir)
    run_until_drained(
        lambda: stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )


def _summed(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/totals").groupBy(*keys).agg(
        F.sum("orders").alias("orders"), F.round(F.sum("exact"), 2).cast("double").alias("revenue"), F.max("last_order_id").alias("last_order_id")
    )


def cafe_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Order count, exact revenue and greatest order id per café, from the totals of ``count_orders``."""
    return _summed(spark, out_dir, ["establishment_id"])


def hourly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Orders and exact revenue per hour of order time, late orders included."""
    return _summed(spark, out_dir, ["window_start"]).where("window_start is not null").drop("last_order_id")


def hourly_revenue_by_cafe(spark: SparkSession, out_dir: str) -> DataFrame:
    """Orders and exact revenue per café and hour of order time, late orders included."""
    return _summed(spark, out_dir, ["establishment_id", "window_start"]).where("window_start is not null").drop("last_order_id")


def fetch_outcomes(stream: DataFrame) -> DataFrame:
    """Running count of calls and last call time per (endpoint, status)."""
    return stream.groupBy("url", "status").agg(
        F.count(F.lit(1)).alias("responses"), F.max("requested_at").alias("last_requested_at")
    )


def write_running_totals(result: DataFrame, checkpoint_dir: str, out_path: str) -> None:
    """Run an aggregate over everything new and rewrite its full current state to ``out_path``
    after each batch (complete mode: the state is one row per group, bounded by hours, cafés or
    endpoints, not by orders)."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    run_until_drained(
        lambda: result.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
