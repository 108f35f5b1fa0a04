"""Uniform random shuffle of a table into shards of exact sizes.

How many rows go from each input partition to each shard is drawn first, from the distribution that
a shuffle of all rows would give (multivariate hypergeometric). Each partition then permutes its own
rows, deals them out by those numbers, and each shard permutes what it got. Every order of all rows
is equally likely, and shard sizes differ by one row at most. A shard consists of cells of bounded size,
whose row counts are drawn too, so each cell knows its first slot and is a task of its own.

The matrix of numbers is never built: partitions are halved again and again, the shards' room is
split between the halves from a seed of their own, and each partition follows its own branch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import saved
from shoplens.sources.tables import read_table

_POSITION_BITS = 33
#: Rows of a cell, about.
CELL_ROWS = 20_000
#: numpy's own draw needs fewer rows than this.
_NUMPY_ROWS = 10**9


def shard_sizes(rows: int, shards: int) -> np.ndarray:
    return rows // shards + (np.arange(shards) < rows % shards)


def draw_rows(room: np.ndarray, rows: int, draw: np.random.Generator) -> np.ndarray:
    """How many of `rows` rows come from each group when they are drawn without replacement from groups
    of `room` rows.

    In a large table every row is first taken or left with the same chance. As many taken or left rows as
    that missed the number by then change sides, all with equal chance, so each choice of `rows` rows stays
    equally likely. The miss is about the root of the table's size."""
    total = int(room.sum())
    if total < _NUMPY_ROWS:
        return draw.multivariate_hypergeometric(room, rows, method="marginals")
    taken = draw.binomial(room, rows / total)
    missing = rows - int(taken.sum())
    if missing == 0:
        return taken
    ends = np.cumsum(room - taken if missing > 0 else taken)
    moved = np.searchsorted(ends, draw.choice(int(ends[-1]), abs(missing), replace=False, shuffle=False), "right")
    return taken + np.sign(missing) * np.bincount(moved, minlength=len(room))


def rows_to_shards(counts: np.ndarray, shards: int, partition: int, seed: int) -> np.ndarray:
    """How many rows of a partition go to each shard, given the row counts of all partitions."""
    ends = np.cumsum([0, *counts])
    low, high, room = 0, len(counts), shard_sizes(int(ends[-1]), shards)
    while high - low > 1:
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high])
        left = draw_rows(room, int(ends[middle] - ends[low]), draw)
        low, high, room = (low, middle, left) if partition < middle else (middle, high, room - left)
    return room


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """`rows` as a struct `row` with its `shard` and its `slot` in the shard, both from 0 on.

    The rows are first stored together with their place, so counting and dealing agree however the
    stored files are split. The driver holds one number per partition. An empty table gives an empty
    result."""
    placed = saved(rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")))
    found = placed.groupBy(F.shiftright("place", _POSITION_BITS).alias("partition")).count().collect()
    counts = np.zeros(max((r["partition"] for r in found), default=0) + 1, np.int64)
    for r in found:
        counts[r["partition"]] = r["count"]
    total = int(counts.sum())
    cells = shards * max(1, -(-total // (shards * CELL_ROWS)))
    shared = rows.sparkSession.sparkContext.broadcast(counts)

    @F.arrow_udf("int")
    def cell_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current, dealt = -1, np.zeros(0, np.int32)
        for batch in batches:
            place = batch.to_numpy()
            partitions, out = place >> _POSITION_BITS, np.zeros(len(place), np.int32)
            for partition in np.unique(partitions):
                if partition != current:
                    current = int(partition)
                    own = rows_to_shards(shared.value, cells, current, seed)
                    dealt = np.random.default_rng([seed, current]).permutation(np.repeat(np.arange(cells, dtype=np.int32), own))
                here = partitions == partition
                out[here] = dealt[place[here] & ((1 << _POSITION_BITS) - 1)]
            yield pa.array(out)

    # Cells are dealt to the shards in turn. The first `total % cells` cells hold one row more.
    sent = placed.withColumn("cell", cell_of("place")).withColumn("order", F.xxhash64("place", F.lit(seed)))
    shard, turn = F.col("cell") % shards, F.floor(F.col("cell") / shards)
    longer = F.greatest(F.lit(0), F.ceil((F.lit(total % cells) - shard) / shards))
    first = turn * (total // cells) + F.least(turn, longer)
    slot = first + F.row_number().over(Window.partitionBy("cell").orderBy("order", "place")) - 1
    return sent.select("row", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 40 shards: size and checksum of the text that arrived, shard and
    slot. Shards hold equal numbers of rows, at most one apart."""
    sent = shuffle_into_shards(read_table(spark, data_dir, "documents"), 40)
    text = F.coalesce("row.text", F.lit(""))
    return sent.select(
        "row.doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
