"""A stored table that changes part by part.

The rows of every part (a month, say) lie in one folder of files. A small list names the folder of
each part; every change writes the parts that it touches to a new folder and then publishes a new
list with one file. Until then, and if the change stops midway, readers see the table as it was.
Folders that no list names any more are left to the storage's expiry rules. One writer at a time."""

from __future__ import annotations

import json
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.sources.writers import overwrite_table, read_as_written

_ENTRY = "part string, folder string, schema string, published long"


def _parts(spark: SparkSession, path: str) -> list:
    """The entries of the list published last: one per part, whose number the layout bounds."""
    entries = spark.read.schema(_ENTRY).parquet(f"{path}/published")
    return entries.join(entries.agg(F.max("published").alias("published")), "published").where("folder IS NOT NULL").collect()


def _publish(spark: SparkSession, path: str, folders: dict[str, str], schema: str) -> None:
    rows = [(part, folder, schema) for part, folder in folders.items()] or [(None, None, schema)]
    entries = spark.createDataFrame(rows, "part string, folder string, schema string").withColumn("published", F.lit(time.time_ns()))
    entries.coalesce(1).write.mode("append").parquet(f"{path}/published")


def _write_parts(rows: DataFrame, path: str, part: str) -> dict[str, str]:
    """Writes `rows` to a new folder; the parts that it holds, each with that folder."""
    folder = f"{path}/data/{uuid.uuid4().hex}"
    written = overwrite_table(rows, folder, partition_by=[part])
    return {r[0]: folder for r in written.select(part).distinct().collect()}


def write_store(df: DataFrame, path: str, part: str) -> DataFrame:
    """Store `df` at `path` in parts by the text column `part`, which has no null, in place of what the
    store held, and return it read back."""
    _publish(df.sparkSession, path, _write_parts(df, path, part), df.schema.json())
    return read_store(df.sparkSession, path, part)


def read_store(spark: SparkSession, path: str, part: str) -> DataFrame:
    """The stored table as last published. A filter on `part` reads only the parts that match."""
    entries = _parts(spark, path)
    if not entries:
        schema = spark.read.schema(_ENTRY).parquet(f"{path}/published").agg(F.max_by("schema", "published")).first()[0]
        return spark.createDataFrame([], StructType.fromJson(json.loads(schema)))
    schema = StructType.fromJson(json.loads(entries[0]["schema"]))
    folders: dict[str, list[str]] = {}
    for entry in entries:
        folders.setdefault(entry["folder"], []).append(entry["part"])
    tables = [
        read_as_written(spark, folder, schema).where(F.col(part).isin(parts)).select(*schema.names)
        for folder, parts in folders.items()
    ]
    return reduce(DataFrame.union, tables)


def merge_store(update: DataFrame, path: str, part: str, key: str) -> DataFrame:
    """Put the rows of `update` in place of all stored rows that share their `key`, whatever part those are
    in, and return the table read back. Only parts that lose or gain rows are written anew. Merging
    the same update again leaves the same rows. `update` is read several times."""
    spark = update.sparkSession
    stored = read_store(spark, path, part)
    keys = update.select(key).distinct()
    touched = stored.select(part, key).join(keys, key, "left_semi").select(part).union(update.select(part)).distinct()
    touched = [r[0] for r in touched.collect()]
    if touched:
        kept = stored.where(F.col(part).isin(touched)).join(keys, key, "left_anti")
        entries = _parts(spark, path)
        folders = {e["part"]: e["folder"] for e in entries if e["part"] not in touched}
        folders |= _write_parts(kept.select(*stored.columns).union(update.select(*stored.columns)), path, part)
        _publish(spark, path, folders, stored.schema.json())
    return read_store(spark, path, part)
