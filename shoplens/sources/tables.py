"""The shop's tables: one Parquet data set per table inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`. Scans are lazy: Catalyst prunes columns and pushes
    filters into the Parquet reader for whatever the caller selects."""
    return spark.read.parquet(table_path(data_dir, name))
