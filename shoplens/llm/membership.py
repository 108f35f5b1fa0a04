"""Dropping rows without a partner before a join has to shuffle them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the broadcast summary: 1 MB, whatever the size of the tables.
SUMMARY_BITS = 1 << 23


def _marked(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """`df` with `_likely`: whether its `column` may occur in the single column of `wanted`. One bit
    per hashed value says so, which is never wrong for a value that occurs."""
    cell = F.pmod(F.xxhash64(wanted.columns[0]), F.lit(SUMMARY_BITS))
    summary = (
        wanted.select(cell.alias("_cell"))
        .groupBy(F.bitmap_bucket_number("_cell").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_cell")).alias("_bits"))
    )
    cells = df.withColumn("_cell", F.pmod(F.xxhash64(column), F.lit(SUMMARY_BITS)))
    near = cells.join(F.broadcast(summary), F.bitmap_bucket_number("_cell") == F.col("_bucket"), "left")
    is_set = F.expr("""shiftright(
        cast(conv(hex(substring(_bits, cast(bitmap_bit_position(_cell) div 8 as int) + 1, 1)), 16, 10) as int),
        cast(bitmap_bit_position(_cell) % 8 as int)) & 1 = 1""")
    return near.select(*df.columns, F.coalesce(is_set, F.lit(False)).alias("_likely"))


def likely_members(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows of `df` whose `column` may occur in the single column of `wanted`.

    Every wanted value passes; others pass at the rate at which bits are set, so an exact join has
    to follow."""
    return _marked(df, column, wanted).where("_likely").drop("_likely")


def without_members(df: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """Rows of `df` whose `column` is null or not in the single column of `gone`, a stored table.

    Most rows are cleared where they are read; only those that may be in `gone` are shuffled to the
    exact join. `df` is read twice and may have columns of any name."""
    rows = _marked(df.select(F.col(column).alias("_key"), F.struct("*").alias("_row")), "_key", gone)
    unsure = rows.where("_likely").join(gone.toDF("_gone"), F.col("_key") == F.col("_gone"), "left_anti")
    return rows.where("NOT _likely").union(unsure).select("_row.*")
