"""Writers for partitioned and bucketed tables, and scans that read only what matches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplens.sources.storage import job_path


def write_partitioned(df: DataFrame, path: str, partition_col: str = "region", slices: int = 16) -> None:
    """Parquet with one directory `<col>=<value>` per key value, replacing the whole target.

    Every value is cut into the same number of `slices` by a hash of its rows, and a slice is
    written by one task, so no value is funnelled through one task and a value has at most `slices`
    files, however many tasks read the input. Raise `slices` for values of many gigabytes.

    A directory name can't tell an empty value from NULL, so the files keep the value as well;
    `read_partitioned` and `filtered_scan` give it back."""
    piece = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(slices))
    # A stated number of partitions keeps adaptive execution from merging the slices again.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartition(parts, F.col(partition_col), piece).withColumn(_kept(partition_col), F.col(partition_col))
    spread.write.mode("overwrite").partitionBy(partition_col).parquet(path)


def _kept(column: str) -> str:
    """Column of the files that repeats the value of a partition column."""
    return f"exact_{column}_value"


def _restored(df: DataFrame) -> DataFrame:
    """`df` with partition columns as they were, taken from the columns that repeat them."""
    repeated = {c: F.col(_kept(c)) for c in df.columns if _kept(c) in df.columns}
    return df.withColumns(repeated).drop(*map(_kept, repeated)) if repeated else df


def read_partitioned(spark: SparkSession, path: str, schema: StructType, partition_col: str = "region") -> DataFrame:
    """What `write_partitioned` wrote from a table with this schema, every value as it was."""
    stored = StructType([*schema, StructField(_kept(partition_col), schema[partition_col].dataType)])
    return _restored(read_as_written(spark, path, stored)).select(*schema.names)


def read_as_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A partitioned table with the column types it was written with: left to itself, Spark reads
    the text `01` of a directory name as the number 1."""
    return spark.read.schema(schema).parquet(path)


def filtered_scan(spark: SparkSession, path: str, column: str = "region", value: str = "Calderwick",
                  columns: list[str] | None = None) -> DataFrame:
    """Rows of a partitioned Parquet data set where the text column `column` equals `value`.

    The filter is written against the scan, so Catalyst turns it into partition pruning when the
    column is a partition column (only that directory is listed and read) and into a Parquet
    pushed filter otherwise (row groups whose statistics exclude the value are skipped)."""
    df = spark.read.parquet(path)
    text = StructType([StructField(f.name, StringType()) if f.name == column else f for f in df.schema])
    df = read_as_written(spark, path, text)
    # Empty values lie in the directory of NULL.
    exact = _kept(column) if value == "" and _kept(column) in df.columns else column
    out = _restored(df.where(F.col(exact) == F.lit(value)))
    return out.select(*columns) if columns else out


def save_bucketed(df: DataFrame, table: str, key: str = "customer_id", buckets: int = 32,
                  path: str | None = None) -> DataFrame:
    """Save a catalog table bucketed (and sorted) by `key`, replacing it, and return it read back.

    Later joins and aggregations on `key` between tables with the same bucket count read the
    buckets in place and skip the shuffle."""
    writer = df.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as Parquet at `path`, replacing what was there, and return it read back
    under its own column types. Rows of a partitioned table are first gathered by partition value:
    adaptive execution splits large values and merges small ones, so the number of files follows
    the size of the data."""
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(path)
    return read_as_written(df.sparkSession, path, df.schema)



def written_once(df: DataFrame) -> DataFrame:
    """`df` written to a new folder in the shared storage and read back, for an intermediate result
    that several parts of a plan read. The cluster's rules for its checkpoint storage expire it."""
    path = job_path(df.sparkSession, "intermediate", uuid.uuid4().hex)
    df.write.parquet(path)
    return read_as_written(df.sparkSession, path, df.schema)
