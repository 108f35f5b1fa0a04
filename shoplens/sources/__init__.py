"""Readers and writers: Parquet tables in a folder, CSV and JSON exports, in-memory records,
partitioned and bucketed tables, and the shared folder where jobs write."""
