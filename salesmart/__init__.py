"""salesmart: café point-of-sale data turned into analytics-ready tables with Spark.

The package is a set of plain functions over DataFrames:

* ``functions`` – column rules (trimming, typing, seat ranges, margins, calendar parts, labels);
* ``sources``   – readers for the raw catalogues, order files and API envelopes;
* ``sinks``     – Parquet, JSON-lines and JDBC writers, including replay-safe appends;
* ``operators`` – table operators built from joins, grouping and windows (latest version per key,
                  market-basket mining, sampling, upserts, data-quality checks);
* ``plans``     – the four enriched tables, the current dimensions and the sales reports;
* ``streaming`` – incremental loads and running aggregates over landed API responses;
* ``jobs``      – multi-table jobs (CSV conversion, curated export, warehouse loads).

Nothing here creates a Spark session or reads settings on import.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming", "jobs"]
