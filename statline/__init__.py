"""statline: turn raw baseball statistics feeds into clean, typed, numbered tables with Spark.

The library reads raw hitting and pitching feeds (Parquet tables, CSV files or zipped CSV
exports), cleans and types them, numbers their rows without a single-task sort, publishes
cleaned, master and query tables as CSV, Parquet, SQL views and database tables, and derives
season-level analytics from the cleaned rows.

Layout:

- ``statline.spec`` / ``statline.baseball``: declarative dataset specs.
- ``statline.functions``: column expressions (lenient casts, name keys, rates).
- ``statline.operators``: DataFrame -> DataFrame operators (cleaning, numbering, dedup, ...).
- ``statline.sources``: readers and writers (CSV, Parquet, ZIP archives, table stores).
- ``statline.plans``: whole jobs composed from operators (transform, load, analytics, audits).
- ``statline.streaming``: Structured Streaming ingest and running totals.
"""

__version__ = "0.1.0"
