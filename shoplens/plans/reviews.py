"""Review jobs over the `product_reviews` table, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import reviews, sentiment_model
from shoplens.sources.storage import output_path
from shoplens.sources.tables import read_table
from shoplens.sources.writers import overwrite_table


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's text in lower case with white space collapsed and trimmed."""
    return reviews.normalized_reviews(_reviews(spark, data_dir))


def parse_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's address and its five-digit postal code, UNKNOWN when absent."""
    return reviews.parse_addresses(_reviews(spark, data_dir))


def zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's address and its first five ASCII digits, '' when absent."""
    return reviews.zip_codes(_reviews(spark, data_dir))


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's sentiment label from its score."""
    return reviews.score_sentiment(_reviews(spark, data_dir))


def group_zscore(spark: SparkSession, data_dir: str, column: str = "amount") -> DataFrame:
    """Each review's amount z-score within its category (sample standard deviation)."""
    return reviews.group_zscore(_reviews(spark, data_dir), column)


def review_score_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: reviews, mean score and reviews per sentiment label."""
    return reviews.review_score_by_product(_reviews(spark, data_dir))


def review_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The feature table, written and returned read back."""
    table = reviews.review_features(_reviews(spark, data_dir))
    return overwrite_table(table, out_path or output_path(spark, data_dir, "review_features"))


def review_sentiment_model(spark: SparkSession, data_dir: str, accuracy_path: str | None = None) -> DataFrame:
    """Train on reviews whose id does not end in 0 and label the held-out ones. Their accuracy, next to
    that of the majority label, is written as a table of one row."""
    labelled = sentiment_model.labelled_reviews(_reviews(spark, data_dir))
    model = sentiment_model.train_sentiment(sentiment_model.training_split(labelled))
    predictions = sentiment_model.predict_sentiment(model, sentiment_model.held_out(labelled))
    accuracy = sentiment_model.held_out_accuracy(predictions, labelled)
    overwrite_table(accuracy, accuracy_path or output_path(spark, data_dir, "sentiment_accuracy"))
    return predictions


def review_sentiment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the sentiment model next to the majority-label baseline."""
    labelled = sentiment_model.labelled_reviews(_reviews(spark, data_dir))
    model = sentiment_model.train_sentiment(sentiment_model.training_split(labelled))
    predictions = sentiment_model.predict_sentiment(model, sentiment_model.held_out(labelled))
    return sentiment_model.held_out_accuracy(predictions, labelled)


# Reference SQL (DuckDB). DuckDB's regular expressions lack Java's Unicode classes, so the
# white-space class is spelled out: \s, the Unicode space separators, U+001C-U+001F and U+0085.

_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_NORM = f"regexp_replace(regexp_replace(lower(text), '{_WS}', ' ', 'g'), '^ | $', '', 'g')"
_SENT = ("CASE WHEN score IS NULL THEN 'unknown' WHEN score >= 4 THEN 'positive' "
         "WHEN score = 3 THEN 'neutral' ELSE 'negative' END")

NORMALIZE_TEXT_SQL = f"""
SELECT review_id, text, {_NORM} AS normalized_text FROM product_reviews
"""

ZIP_CODES_SQL = """
SELECT review_id, address_raw, regexp_extract(address_raw, '[0-9]{5}', 0) AS zip_code FROM product_reviews
"""

SCORE_SENTIMENT_SQL = f"""
SELECT review_id, score, {_SENT} AS sentiment FROM product_reviews
"""

_ZSCORE = """
WITH s AS (SELECT category, COUNT(amount) AS n, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS s1,
                  CAST(SUM(CAST(amount AS DECIMAL(18,2)) * CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS s2,
                  MIN(amount) AS lo, MAX(amount) AS hi
           FROM product_reviews GROUP BY category)
SELECT r.*, CASE WHEN s.n < 2 OR s.lo = s.hi THEN 0.0
                 ELSE (r.amount - s.s1 / s.n) / sqrt(greatest((s.s2 - s.s1 * s.s1 / s.n) / (s.n - 1), 0.0)) END AS amount_zscore
FROM product_reviews r LEFT JOIN s ON r.category IS NOT DISTINCT FROM s.category
"""

GROUP_ZSCORE_SQL = f"""
SELECT review_id, category, amount, amount_zscore FROM ({_ZSCORE}) z
"""

REVIEW_SCORE_BY_PRODUCT_SQL = f"""
SELECT product_id, COUNT(*) AS n_reviews, AVG(score) AS avg_score,
       COUNT(CASE WHEN {_SENT} = 'positive' THEN 1 END) AS positive,
       COUNT(CASE WHEN {_SENT} = 'neutral' THEN 1 END) AS neutral,
       COUNT(CASE WHEN {_SENT} = 'negative' THEN 1 END) AS negative,
       COUNT(CASE WHEN {_SENT} = 'unknown' THEN 1 END) AS unknown
FROM product_reviews GROUP BY product_id
"""

PARSE_ADDRESSES_SQL = r"""
SELECT review_id, address_raw AS original,
       COALESCE(NULLIF(regexp_extract(address_raw, '\p{Nd}{5}', 0), ''), 'UNKNOWN') AS zip_code
FROM product_reviews
"""

REVIEW_FEATURES_SQL = f"""
SELECT review_id, product_id, category, {_NORM} AS normalized_text,
       COALESCE(NULLIF(regexp_extract(address_raw, '\\p{{Nd}}{{5}}', 0), ''), 'UNKNOWN') AS zip_code,
       {_SENT} AS sentiment, amount_zscore
FROM ({_ZSCORE}) z
"""


def review_terms(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Words of the reviews with their counts by sentiment, written as a table."""
    return overwrite_table(reviews.review_terms(_reviews(spark, data_dir)), out_path or output_path(spark, data_dir, "review_terms"))


REVIEW_TERMS_SQL = f"""
WITH w AS (SELECT unnest(list_distinct(string_split({_NORM}, ' '))) AS word, {_SENT} AS label FROM product_reviews)
SELECT word, COUNT(*) AS reviews, COUNT(*) FILTER (label = 'positive') AS positive, COUNT(*) FILTER (label = 'neutral') AS neutral,
       COUNT(*) FILTER (label = 'negative') AS negative, COUNT(*) FILTER (label = 'unknown') AS unknown,
       CAST(COUNT(*) FILTER (label = 'negative') AS DOUBLE) / NULLIF(COUNT(*) FILTER (label <> 'unknown'), 0) AS negative_share
FROM w WHERE word <> '' GROUP BY word
"""
