"""shoplens: batch and streaming analytics for a web shop, built on Spark DataFrames.

The package turns the shop's raw exports (access logs, orders, returns, customers,
products, price bars, reviews and account transactions) into clean tables and reports.
Every operator is a function from DataFrames to a DataFrame made of Spark's built-in
expressions, so Catalyst can prune, push down and plan it, and it scales with the cluster.

Layout:
    functions/  column expressions (money sums, date and log parsing, text clean-up, labels)
    operators/  DataFrame -> DataFrame operators grouped by subject
    sources/    readers and writers (Parquet, CSV, JSON, records, partitioned and bucketed tables)
    plans/      jobs that bind operators to the shop's tables in a folder
    streaming/  Structured Streaming versions of the ingest and running reports
"""

__version__ = "0.1.0"
