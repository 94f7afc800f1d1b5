"""Readers: catalogue CSV, order JSON files, Parquet layers, API envelopes and the API itself."""

from salesmart.sources.envelopes import (
    body_status,
    envelope_items,
    envelope_orders,
    parse_body,
)
from salesmart.sources.fetch import fetch_responses
from salesmart.sources.files import (
    read_in_stored_order,
    scan_csv_inferred,
    scan_csv_text,
    scan_json_array,
    scan_json_object,
    scan_parquet,
)
from salesmart.sources.tables import load_table, table_path

__all__ = [
    "body_status", "envelope_items", "envelope_orders", "parse_body", "fetch_responses",
    "read_in_stored_order", "scan_csv_inferred", "scan_csv_text", "scan_json_array",
    "scan_json_object", "scan_parquet", "load_table", "table_path",
]
