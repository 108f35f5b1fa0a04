"""Packing of documents into batches of similar length.

A batch is padded to one length, so mixed lengths waste tokens. Lengths are counted over the whole
corpus, dynamic programming chooses the bucket boundaries with the least total padding, and inside
each bucket batches are filled up to a budget of padded tokens.

Lengths are rounded up to a grid of steps of at most 1/32 of the length, which bounds the histogram
to some hundred values for any corpus; boundaries are optimal on that grid."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table

BUCKETS = 16
TOKENS_PER_BATCH = 65_536
#: Rows of a bucket that are numbered together. A larger bucket is numbered in slices, each with at
#: most one batch that is not full.
SLICE_ROWS = 100_000
_WORD_GAP = r"[\x20\x09-\x0D]+"


def token_count(text: Column) -> Column:
    """Words of a text plus one end token; a null text has the end token only."""
    words = F.split(F.trim(F.coalesce(text, F.lit(""))), _WORD_GAP)
    return F.size(F.filter(words, lambda w: w != "")) + 1


def padded_length(length: Column) -> Column:
    """The length rounded up to the grid: exact up to 32, then 32 steps between powers of two."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)))) - 5, F.lit(0)))
    return (F.ceil(length / step) * step).cast("long")


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """Upper bounds, taken from ascending `lengths`, of at most `buckets` buckets with the least
    total padding for `counts` documents of each length."""
    size = len(lengths)
    rows, tokens = np.cumsum([0, *counts]), np.cumsum([0, *(counts * lengths)])
    # padding[i, j]: lengths i to j in one bucket
    padding = (rows[None, 1:] - rows[:-1, None]) * lengths[None, :] - (tokens[None, 1:] - tokens[:-1, None])
    padding = np.where(np.arange(size)[:, None] <= np.arange(size), padding, np.inf)
    best, choices = padding[0], []
    for _ in range(1, min(buckets, size)):
        total = np.vstack([np.full(size, np.inf), best[:-1, None] + padding[1:]])
        total[0] = padding[0]
        choices.append(total.argmin(0))
        best = total.min(0)
    bounds, last = [], size - 1
    for choice in [*reversed(choices), np.zeros(size, int)]:
        if last >= 0:
            bounds.append(lengths[last])
            last = choice[last] - 1
    return np.array(bounds[::-1])


def pack_by_length(
    docs: DataFrame, length: Column, buckets: int = BUCKETS, tokens_per_batch: int = TOKENS_PER_BATCH
) -> DataFrame:
    """`docs` as a struct `row` with its `n_tokens`, the padded length `bucket_tokens` of its bucket,
    and its batch: `slice` and `batch` number within the bucket, `position` in the batch.

    A batch holds as many rows as its budget allows at the padded length, at least one: a longer
    document has a batch to itself and is never cut. An empty table gives an empty result."""
    rows = docs.select(F.struct("*").alias("row"), length.cast("long").alias("n_tokens"))
    grid = padded_length(F.col("n_tokens")).alias("grid")
    histogram = rows.groupBy(grid).count().orderBy("grid").toPandas()
    if histogram.empty:
        histogram.loc[0] = [1, 1]
    lengths, counts = histogram["grid"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    bounds = bucket_bounds(lengths, counts, buckets)
    per_bucket = np.bincount(np.searchsorted(bounds, lengths), counts, len(bounds))
    slices = np.ceil(per_bucket / SLICE_ROWS).astype(int)

    bucket = F.size(F.filter(F.array(*[F.lit(int(b)) for b in bounds]), lambda b: b < padded_length(F.col("n_tokens")))) + 1
    pick = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("bucket"))
    # Rows are dealt by their place in the input, so that repeated rows spread like all others.
    dealt = rows.withColumn("place", F.xxhash64(F.monotonically_increasing_id())).withColumn("bucket", bucket)
    dealt = dealt.withColumns({"bucket_tokens": pick(bounds), "slice": F.pmod("place", pick(slices)).cast("int")})
    number = F.row_number().over(Window.partitionBy("bucket", "slice").orderBy("place")) - 1
    per_batch = F.greatest(F.floor(F.lit(tokens_per_batch) / F.col("bucket_tokens")), F.lit(1))
    return dealt.withColumn("number", number).select(
        "row", "n_tokens", "bucket_tokens", "slice",
        F.floor(F.col("number") / per_batch).alias("batch"), (F.col("number") % per_batch).alias("position"),
    )


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket, batch and position of every document, packed by its number of words."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", token_count(F.col("text")).alias("words"))
    packed = pack_by_length(documents, F.col("words"))
    return packed.select("row.doc_id", *packed.columns[1:])


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """`docs` with all columns and the place of every document in a batch. A column of `docs` named like one
    of those for the place gives way to it."""
    packed = pack_by_length(docs, token_count(F.col("text")))
    place = packed.columns[1:]
    return packed.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in place], *place)
