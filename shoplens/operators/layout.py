"""Table layout and reuse: key skew, salting, partition counts, shared persisted tables and
long iterative jobs with lineage cuts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplens.functions.labels import skew_level
from shoplens.sources.storage import shared_root

# Storage levels by name. MEMORY_ONLY_SER and MEMORY_AND_DISK_SER are accepted as the names older
# Spark releases used for what are now MEMORY_ONLY and MEMORY_AND_DISK.
STORAGE_LEVELS = {
    "MEMORY_ONLY": StorageLevel.MEMORY_ONLY,
    "MEMORY_ONLY_2": StorageLevel.MEMORY_ONLY_2,
    "MEMORY_ONLY_SER": StorageLevel.MEMORY_ONLY,
    "MEMORY_AND_DISK": StorageLevel.MEMORY_AND_DISK,
    "MEMORY_AND_DISK_2": StorageLevel.MEMORY_AND_DISK_2,
    "MEMORY_AND_DISK_SER": StorageLevel.MEMORY_AND_DISK,
    "MEMORY_AND_DISK_DESER": StorageLevel.MEMORY_AND_DISK_DESER,
    "DISK_ONLY": StorageLevel.DISK_ONLY,
    "DISK_ONLY_2": StorageLevel.DISK_ONLY_2,
    "DISK_ONLY_3": StorageLevel.DISK_ONLY_3,
    "OFF_HEAP": StorageLevel.OFF_HEAP,
}


def storage_level(name: str | None) -> StorageLevel:
    """The storage level with this name; an unknown or missing name means MEMORY_AND_DISK."""
    return STORAGE_LEVELS.get((name or "").upper(), StorageLevel.MEMORY_AND_DISK)


def key_skew(df: DataFrame, column: str = "category") -> DataFrame:
    """Rows and percentage of rows per value of `column` (NULL is a group), count descending.
    The total is a scalar subquery over the same scan, so no global window gathers the keys
    into one task and nothing runs eagerly."""
    total = df.select(F.count(F.lit(1))).scalar()
    return (
        df.groupBy(F.col(column).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("percentage", F.col("row_count").cast("double") / total.cast("double") * F.lit(100.0))
        .orderBy(F.col("row_count").desc(), F.col("key_value").asc_nulls_first())
    )


def region_skew(df: DataFrame, column: str = "region", severe: float = 50, suspect: float = 30) -> DataFrame:
    """key_skew with the key named after the column and a level: severe, suspect or ok."""
    return key_skew(df, column).select(
        F.col("key_value").alias(column), "row_count", "percentage",
        skew_level("percentage", severe, suspect).alias("level"),
    )


def row_salt(df: DataFrame, num_salts: int) -> Column:
    """A repeatable salt in [0, num_salts) from a hash of the whole row, so rows of one key
    spread over all salts and the same input always gets the same salts."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(num_salts)).cast("int")


def salt_key(df: DataFrame, column: str = "category", num_salts: int = 4,
             salt: Column | None = None) -> DataFrame:
    """Add `salted_key` = '<key>_<salt>' with the salt in [0, num_salts); NULL for a NULL key.
    Removing the last '_' and what follows gives the key back."""
    s = salt if salt is not None else row_salt(df, num_salts)
    return df.withColumn("salted_key", F.concat(F.col(column).cast("string"), F.lit("_"), s.cast("string")))


def resize_partitions(df: DataFrame, n: int = 8, compact: bool = False) -> DataFrame:
    """The same rows in `n` partitions. With `compact`, partitions are merged without a shuffle
    (at most `n`, never more than before); otherwise rows are shuffled round-robin into
    exactly `n` partitions of similar size."""
    return df.coalesce(n) if compact else df.repartition(n)


@contextmanager
def shared_table(df: DataFrame, level: str | None = "MEMORY_AND_DISK") -> Iterator[DataFrame]:
    """Persist `df` at the named level for the reports built inside the block, and release it
    when the block ends, also on failure. Reports must be computed or written inside the
    block; a lazy report used afterwards would recompute its input."""
    kept = df.persist(storage_level(level))
    try:
        yield kept
    finally:
        kept.unpersist()


def _completed(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def amount_times_step(df: DataFrame, i: int) -> DataFrame:
    """The default step: `iter_<i>` = amount x i."""
    return df.withColumn(f"iter_{i}", F.col("amount") * F.lit(float(i)))


def iterate_table(df: DataFrame, n: int = 10, step: Callable[[DataFrame, int], DataFrame] = amount_times_step,
                  state_path: str | None = None, every: int = 5) -> DataFrame:
    """Apply `step` for i = 1..n, cutting the lineage every `every` steps.

    With `state_path` (shared storage, one folder per run) each cut is a Parquet table `step=<i>`
    under it. A run that stopped resumes from its last cut; one that finished is never used again.
    Without it the cut is a reliable checkpoint to the session's checkpoint folder. Either way the
    result does not depend on where the lineage is cut."""
    spark = df.sparkSession
    start = 0
    if state_path and _completed(spark, f"{state_path}/finished"):
        raise ValueError(f"the run in {state_path} has finished; name a new folder")
    if state_path:
        for i in range(n - n % every, 0, -every):
            if _completed(spark, f"{state_path}/step={i}"):
                df = spark.read.parquet(f"{state_path}/step={i}")
                start = i
                break
    for i in range(start + 1, n + 1):
        df = step(df, i)
        if i % every == 0:
            if state_path:
                df.write.mode("overwrite").parquet(f"{state_path}/step={i}")
                df = spark.read.parquet(f"{state_path}/step={i}")
            else:
                shared_root(spark)
                df = df.checkpoint(eager=True)
    if state_path:
        spark.range(1).write.parquet(f"{state_path}/finished")
    return df
