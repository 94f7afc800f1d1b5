"""Writers: JSON-lines landing, Parquet layers, JDBC warehouse tables and replay-safe appends."""

from salesmart.sinks.files import land_json, parquet_keyed_append, parquet_overwrite, write_csv

__all__ = [
    "land_json", "parquet_keyed_append", "parquet_overwrite", "write_csv",
    
]
