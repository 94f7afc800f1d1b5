"""Incremental processing of landed API responses with Structured Streaming."""

from salesmart.streaming.mart import refresh_sales_mart, sales_mart
from salesmart.streaming.responses import (
    cafe_totals,
    count_orders,
    fetch_outcomes,
    hourly_revenue,
    hourly_revenue_by_cafe,
    load_incremental,
    read_response_stream,
    run_until_drained,
    write_running_totals,
)

__all__ = [
    "cafe_totals", "count_orders", "fetch_outcomes", "hourly_revenue", "hourly_revenue_by_cafe", "load_incremental",
    "read_response_stream", "refresh_sales_mart", "run_until_drained", "sales_mart", "write_running_totals",
]
