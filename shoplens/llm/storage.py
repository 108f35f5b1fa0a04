"""Intermediate tables that several later steps read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shoplens.sources.storage import job_path


def saved(df: DataFrame) -> DataFrame:
    """`df` written once as Parquet to a new folder in the shared storage and read back, so later
    steps neither compute it again nor depend on the executors that did. The folder lives as long
    as the cluster keeps its checkpoint storage, because results may still be read from it."""
    path = job_path(df.sparkSession, "intermediate", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
