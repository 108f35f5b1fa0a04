"""Near-duplicate vectors of the same label by cosine similarity, exact at the threshold.

Vectors are scaled to length one and rounded to 8-bit integers. The rounding error of each vector is
kept as the length of what rounding took away, and by the Cauchy-Schwarz inequality it bounds how
far the product of two rounded vectors can be from their cosine. Blocks of vectors are multiplied
tile by tile in integers; only pairs whose bound reaches the threshold are computed again in
double precision.

Vectors with the same components are compared once, with their number as weight, and every tile
returns counts of links and a spanning forest of them, never all pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.storage import saved
from shoplens.sources.tables import read_table

#: Vectors of one block; a tile is the product of two blocks.
BLOCK_ROWS = 2048


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale of each vector, and the length of its rounding error."""
    scale = np.abs(unit).max(1) / 127
    whole = np.rint(unit / scale[:, None])
    error = np.linalg.norm(unit - whole * scale[:, None], axis=1)
    return whole.astype(np.int8), scale, error


def linked_rows(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of vectors, one from each array, whose cosine reaches the threshold."""
    units = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right)]
    (a, scale_a, error_a), (b, scale_b, error_b) = map(quantised, units)
    rounding = 1e-6 + 1e-7 * a.shape[1]  # of the sums in single precision
    found = [np.zeros((0, 2), np.int64)]
    for begin in range(0, len(a), 256):
        end = begin + 256
        dot = a[begin:end].astype(np.float32) @ b.T.astype(np.float32)
        slack = error_a[begin:end, None] * (1 + error_b) + error_b + rounding
        near = np.argwhere(dot * scale_a[begin:end, None] * scale_b + slack >= threshold)
        near[:, 0] += begin
        exact = (left[near[:, 0]] * right[near[:, 1]]).sum(1)
        exact /= np.linalg.norm(left[near[:, 0]], axis=1) * np.linalg.norm(right[near[:, 1]], axis=1)
        found.append(near[exact >= threshold])
    return tuple(np.concatenate(found).T)


def _forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions of pairs that connect what all pairs connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    keep = []
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        x, y = root(x), root(y)
        if x != y:
            parent[x] = y
            keep.append(k)
    return np.array(keep, np.int64)


def similar_vectors(
    vectors: DataFrame, threshold: float = 0.98, vector: str = "embedding", label: str = "label", id_column: str = "vec_id"
) -> DataFrame:
    """`id`, `n_links`, `component_id` and `kept` per row of `vectors`.

    Rows link when their labels are equal and the cosine of their vectors is `threshold` or more.
    Null, empty and zero vectors, vectors with a null or non-finite component and rows without
    label or id link with nothing. Vectors of different lengths don't link."""
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v")
    )
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = (F.size("v") > 0) & finite & F.exists("v", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    rows = rows.withColumn("v", F.when(usable, F.transform("v", lambda x: x + 0.0)))
    classes = saved(
        rows.where("v IS NOT NULL").groupBy("label", "v").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    )
    groups = classes.groupBy("label", F.size("v").alias("width")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = classes.withColumn("width", F.size("v")).join(groups, ["label", "width"])
    placed = placed.withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        one = block.iloc[:1][["label", "width", "block", "blocks"]].copy()
        one["reps"], one["copies"] = [block["rep"].to_numpy().tobytes()], [block["copies"].to_numpy().tobytes()]
        one["data"] = [np.stack(block["v"].to_list()).tobytes()]
        return one

    kind = vectors.schema[label].dataType.simpleString()
    schema = f"label {kind}, width int, block int, blocks int, reps binary, copies binary, data binary"
    blocks = saved(placed.groupBy("label", "width", "block").applyInPandas(pack, schema))
    left = blocks.withColumn("other", F.explode(F.sequence("block", F.col("blocks") - 1)))
    right = blocks.select("label", "width", F.col("block").alias("other"), *[F.col(c).alias(f"{c}_2") for c in ("reps", "copies", "data")])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in (row for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist()):
                ids, copies = (
                    [np.frombuffer(tile[c + side], np.int64) for side in ("", "_2")] for c in ("reps", "copies")
                )
                data = [np.frombuffer(tile["data" + side]).reshape(-1, tile["width"]) for side in ("", "_2")]
                a, b = linked_rows(*data, threshold)
                if tile["block"] == tile["other"]:
                    a, b = a[a < b], b[a < b]
                links = [np.bincount(a, copies[1][b], len(ids[0])), np.bincount(b, copies[0][a], len(ids[1]))]
                a, b = ids[0][a], ids[1][b]
                keep = _forest(a, b)
                nodes = np.concatenate(ids)
                yield pa.RecordBatch.from_pydict({
                    "a": np.concatenate([nodes, a[keep]]),
                    "b": np.concatenate([nodes, b[keep]]),
                    "links": np.concatenate([*links, np.zeros(len(keep))]).astype(np.int64),
                })

    tiles = left.join(right, ["label", "width", "other"]).repartition("label", "width", "block", "other")
    found = saved(tiles.mapInArrow(compare, "a long, b long, links long"))
    groups = connected_components(found.select("a", "b"))
    counts = found.where("a = b").groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    classes = classes.join(counts, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("grp")
    )
    return rows.join(classes, ["label", "v"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("grp", "id").alias("component_id"),
        F.coalesce(F.coalesce("grp", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding among those of its label."""
    return similar_vectors(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
