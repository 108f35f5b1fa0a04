"""Review features: normalized text, postal codes, sentiment labels and amount z-scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.labels import sentiment
from shoplens.functions.text import ascii_zip, normalize_text, unicode_zip_or_unknown


def normalized_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", "text", normalize_text("text").alias("normalized_text"))


def parse_addresses(reviews: DataFrame) -> DataFrame:
    """(review_id, original, zip_code): the first five Unicode digits, or 'UNKNOWN'."""
    return reviews.select(
        "review_id",
        F.col("address_raw").alias("original"),
        unicode_zip_or_unknown("address_raw").alias("zip_code"),
    )


def zip_codes(reviews: DataFrame) -> DataFrame:
    """(review_id, address_raw, zip_code): the first five ASCII digits, '' if none."""
    return reviews.select("review_id", "address_raw", ascii_zip("address_raw").alias("zip_code"))


def score_sentiment(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", "score", sentiment("score").alias("sentiment"))


def add_group_zscore(df: DataFrame, column: str = "amount", group: str = "category") -> DataFrame:
    """Add `<column>_zscore` within each group using the sample standard deviation. When the
    deviation is 0 or undefined (fewer than two values, or all equal) every row of the group
    gets 0.0; otherwise a NULL value gives NULL.

    The statistics are one row per group, joined back null-safely, instead of a window: a
    window would put each group, however large, in a single task."""
    stats = df.groupBy(F.col(group).alias("_g")).agg(
        F.avg(column).alias("_mean"), F.stddev_samp(column).alias("_sd"),
        F.min(column).alias("_lo"), F.max(column).alias("_hi"),
    )
    flat = F.col("_sd").isNull() | (F.col("_sd") == 0) | (F.col("_lo") == F.col("_hi"))
    z = F.when(flat, F.lit(0.0)).otherwise((F.col(column) - F.col("_mean")) / F.col("_sd"))
    joined = df.join(stats, df[group].eqNullSafe(stats["_g"]), "left")
    return joined.withColumn(f"{column}_zscore", z).drop("_g", "_mean", "_sd", "_lo", "_hi")


def group_zscore(reviews: DataFrame, column: str = "amount") -> DataFrame:
    return add_group_zscore(reviews.select("review_id", "category", column), column).select(
        "review_id", "category", column, f"{column}_zscore"
    )


def review_features(reviews: DataFrame) -> DataFrame:
    """One row per review: normalized text, postal code, sentiment and amount z-score."""
    base = reviews.select(
        "review_id",
        "product_id",
        "category",
        "amount",
        normalize_text("text").alias("normalized_text"),
        unicode_zip_or_unknown("address_raw").alias("zip_code"),
        sentiment("score").alias("sentiment"),
    )
    return add_group_zscore(base, "amount").select(
        "review_id", "product_id", "category", "normalized_text", "zip_code", "sentiment", "amount_zscore"
    )


def review_score_by_product(reviews: DataFrame) -> DataFrame:
    """Per product: reviews, mean non-NULL score and reviews per sentiment label."""
    label = sentiment("score")
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("score").alias("avg_score"),
        *[F.count(F.when(label == name, 1)).alias(name) for name in ("positive", "neutral", "negative", "unknown")],
    )


def review_terms(reviews: DataFrame) -> DataFrame:
    """Per word of the normalized texts: the reviews that contain it, in all and by sentiment, and the
    negative share of those with a known sentiment. A word counts once per review."""
    words = F.array_distinct(F.split(normalize_text("text"), " "))
    labels = ["positive", "neutral", "negative", "unknown"]
    terms = reviews.select(F.explode(words).alias("word"), sentiment("score").alias("_label")).where("word <> ''")
    counts = terms.groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), *[F.count(F.when(F.col("_label") == x, 1)).alias(x) for x in labels]
    )
    known = (F.col("reviews") - F.col("unknown")).cast("double")
    return counts.withColumn("negative_share", F.try_divide(F.col("negative").cast("double"), known))
