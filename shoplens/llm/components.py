"""Connected components of a graph given as a table of links, by alternating star contractions.

Links that are read together are first replaced by stars around their smallest nodes, which leaves
fewer and shorter paths. Every round then links each node to the smallest node it knows, first among
its larger neighbours, then among its smaller ones, until every component is a star around its
smallest node. Rounds grow with the logarithm of the component's size. Each step is a grouped minimum
and a join; no component is gathered in one task, and each round is cut from its history by a
checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.storage import shared_root


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links between `a` and `b`, ascending, and the smallest node reachable from each."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while (least[one] != least[other]).any():
        low, high = np.minimum(least[one], least[other]), np.maximum(least[one], least[other])
        np.minimum.at(least, high, low)
        while (least[least] != least).any():
            least = least[least]
    return nodes, nodes[least]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links as stars with the same components, batch by batch."""
    for batch in batches:
        nodes, least = smallest_reachable(*(batch.column(c).to_numpy(zero_copy_only=False) for c in "ab"))
        far = nodes != least
        yield pa.RecordBatch.from_arrays([pa.array(x[far], batch.schema.field("a").type) for x in (nodes, least)], ["a", "b"])


def _is_done(stars: DataFrame) -> bool:
    """Whether every node has one link to a smaller node or is only linked to."""
    ends = stars.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
    each = ends.groupBy("end.node").agg((F.sum("end.up") + F.max("end.down")).alias("roles"))
    return (each.agg(F.max("roles")).first()[0] or 0) <= 1


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for every node of `links` (columns `a`
    and `b` of one orderable type) that is not itself the smallest. Links to itself and links with
    a null end are ignored; repeats are harmless."""
    shared_root(links.sparkSession)
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = ordered.mapInArrow(_stars, ordered.schema).distinct().checkpoint()
    while not _is_done(stars):
        both = stars.union(stars.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        moved = smaller.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = moved.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
