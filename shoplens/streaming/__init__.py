"""Structured Streaming jobs: the access-log ingest, running status counts, the latest clean
close per symbol and monthly revenue by category over arriving order exports.

Every job keeps its progress and state in a checkpoint folder on shared storage, so a stop at
any point followed by a restart gives the same final tables as one uninterrupted run. Inputs
are folders of Parquet files that grow as files arrive.
"""
