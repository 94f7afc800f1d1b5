"""Outages of the order API.

Few endpoints take all calls, so the calls of one endpoint can't be put in order by one task. Each
span of time is ordered on its own and cut into stretches of calls that all failed or all
succeeded. Only the first and last stretch of a span can go on in its neighbours; those, at most two
per endpoint and span, are then joined in order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.workspace import materialise

SPAN_SECONDS = 3600


def _stretches(responses: DataFrame, span_seconds: int) -> DataFrame:
    """Unbroken stretches of equal outcome per endpoint and span, with what comes right after each
    (next_at, null at the end of the span) and whether it is the first or last of its span."""
    failed = F.coalesce(F.col("status") >= 400, F.lit(True))
    calls = responses.select("url", "response_id", "requested_at", failed.alias("failed"), F.floor(F.unix_micros("requested_at") / (span_seconds * 1_000_000)).alias("span"))
    ordered = Window.partitionBy("url", "span").orderBy("requested_at", "response_id")
    changed = F.coalesce(F.col("failed") != F.lag("failed").over(ordered), F.lit(False)).cast("int")
    calls = calls.withColumns({"changed": changed, "following": F.lead("requested_at").over(ordered)})
    calls = calls.withColumn("stretch", F.sum("changed").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    place = F.struct("requested_at", "response_id")
    stretches = calls.groupBy("url", "span", "stretch").agg(
        F.any_value("failed").alias("failed"), F.min(place).alias("first_call"), F.count("*").alias("failed_calls"), F.max_by("following", place).alias("next_at")
    )
    return stretches.withColumns({"opens": F.col("stretch") == 0, "closes": F.col("next_at").isNull()})


def _joined(edges: DataFrame) -> DataFrame:
    """Stretches at the edges of spans, those that go on in the next span joined with what follows."""
    ordered = Window.partitionBy("url").orderBy("span", "stretch")
    goes_on = F.col("opens") & (F.col("failed") == F.lag("failed").over(ordered))
    edges = edges.withColumns({"begins": (~F.coalesce(goes_on, F.lit(False))).cast("int"), "next_at": F.coalesce("next_at", F.lead("first_call.requested_at").over(ordered))})
    edges = edges.withColumn("outage", F.sum("begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return edges.groupBy("url", "outage").agg(
        F.any_value("failed").alias("failed"), F.min("first_call").alias("first_call"), F.sum("failed_calls").alias("failed_calls"),
        F.max_by("next_at", F.struct("span", "stretch")).alias("next_at"),
    )


def api_outages(responses: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Each unbroken run of failed calls of an endpoint: its first call and start, how many calls failed,
    when the next call succeeded and how many whole seconds that took (both null while it lasts).

    A call fails without a status or with one of 400 or more."""
    stretches = materialise(_stretches(responses, span_seconds))
    at_edge = F.col("opens") | F.col("closes")
    columns = ["url", "failed", "first_call", "failed_calls", "next_at"]
    outages = stretches.where(~at_edge).select(*columns).unionByName(_joined(stretches.where(at_edge)).select(*columns)).where("failed")
    micros = F.unix_micros("next_at") - F.unix_micros("first_call.requested_at")
    return outages.select(
        "url", F.col("first_call.response_id").alias("first_response_id"), F.col("first_call.requested_at").alias("started_at"), "failed_calls",
        F.col("next_at").alias("recovered_at"), F.floor(micros / 1_000_000).alias("outage_seconds"),
    )
