"""Exact deduplication of texts with a separate way for heavy hitters.

A Misra-Gries summary (Spark's frequent-items sketch) names every digest that may hold a large
share of the rows. The true counts and winners of those few are broadcast, so their copies are
settled where they are read. All other digests have small groups and go through an ordinary
shuffle. Texts are equal when their SHA-256 digests are; a null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table

#: Digests reported as frequent, the most that are ever broadcast.
FREQUENT = 1000
#: Counters of the summary: any digest with more than about 1 / COUNTERS of all rows is found.
COUNTERS = 10000

_DIGEST = "_text_digest"
_KEEP = "_keep_id"
_SIZE = "_group_size"


def frequent_winners(digests: DataFrame, id_column: str) -> DataFrame:
    """Digest, largest id and exact row count of each frequent digest; at most FREQUENT rows."""
    summary = digests.agg(F.expr(f"approx_top_k({_DIGEST}, {FREQUENT}, {COUNTERS})").alias("top"))
    frequent = summary.select(F.explode("top.item").alias(_DIGEST))
    return (
        digests.join(F.broadcast(frequent), _DIGEST, "left_semi")
        .groupBy(_DIGEST)
        .agg(F.max(id_column).alias(_KEEP), F.count(F.lit(1)).alias(_SIZE))
    )


def _digest(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias(_DIGEST)


def duplicate_groups(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per row of `docs`: its id, the id that stays of its group of equal texts (the
    largest), the group's row count, whether this row has that id, and the text's digest.

    Null ids rank below all others; in a group without any id `keep_id` is null and `kept` false.
    Rows that repeat the largest id are all marked as kept."""
    digests = docs.select(id_column, _digest(text))
    tagged = digests.join(F.broadcast(frequent_winners(digests, id_column)), _DIGEST, "left")
    group = Window.partitionBy(_DIGEST)
    rare = (
        tagged.where(F.col(_SIZE).isNull())
        .withColumn(_KEEP, F.max(id_column).over(group))
        .withColumn(_SIZE, F.count(F.lit(1)).over(group))
    )
    return (
        tagged.where(F.col(_SIZE).isNotNull())
        .unionByName(rare)
        .select(
            id_column,
            F.col(_KEEP).alias("keep_id"),
            F.col(_SIZE).alias("group_size"),
            F.coalesce(F.col(id_column) == F.col(_KEEP), F.lit(False)).alias("kept"),
            F.col(_DIGEST).alias("text_sha256"),
        )
    )


def drop_duplicate_texts(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """`docs` with exactly one row of each group of equal texts: one with the largest id, columns
    unchanged. Of rows that repeat that id, any one stays.

    Losers of frequent groups are dropped before the shuffle; ranking keeps at most one row per
    digest and task there, so no group meets whole in one task."""
    rows = docs.select(F.col(id_column).alias("_id"), _digest(text), F.struct("*").alias("_row"))
    winners = frequent_winners(docs.select(F.col(id_column).alias("_id"), _digest(text)), "_id")
    left = rows.join(F.broadcast(winners), _DIGEST, "left").where(
        F.col(_SIZE).isNull() | F.col("_id").eqNullSafe(F.col(_KEEP))
    )
    best_first = Window.partitionBy(_DIGEST).orderBy(F.col("_id").desc_nulls_last())
    return left.withColumn("_rank", F.row_number().over(best_first)).where("_rank = 1").select("_row.*")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document: which id stays, how many rows, which digest."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the largest id of each group of equal texts."""
    return drop_duplicate_texts(docs)


#: DuckDB: group of equal texts of every document.
DOCUMENT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
