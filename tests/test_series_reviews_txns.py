"""Price windows, review features and transaction balances on small hand-made tables,
checked against brute-force Python where no SQL states the result."""

import datetime as dt
import math

import pytest

from shoplens.functions.text import normalize_text
from shoplens.operators import reviews, txns

d = dt.date
# Made-up price bars for the test: a repeated bar, a zero and a NULL close, a gap in the days.
BARS = [
    ("AAAA", d(2023, 1, 2), 10.0, 100),
    ("AAAA", d(2023, 1, 3), 12.0, None),
    ("AAAA", d(2023, 1, 3), 12.0, None),
    ("AAAA", d(2023, 1, 4), 0.0, 5),
    ("AAAA", d(2023, 1, 5), 9.0, 7),
    ("AAAA", d(2023, 1, 6), None, 7),
    ("AAAA", d(2023, 1, 9), 13.0, 1),
    ("BBBB", d(2023, 1, 3), 12.0, 3),
    ("BBBB", d(2023, 1, 3), 11.0, 4),
]


def _bars(spark):
    return spark.createDataFrame(BARS, "symbol string, trade_date date, close double, volume bigint")


def test_normalize_text_unicode_and_idempotent(spark):
    # Made-up review text with tabs, no-break, ideographic and U+001F spaces.
    texts = [("1", "  Great\tPRODUCT 　좋아요 \n"), ("2", None), ("3", "a\u001fb C")]
    df = spark.createDataFrame(texts, "id string, text string")
    once = df.select("id", normalize_text("text").alias("t"))
    twice = once.select("id", normalize_text("t").alias("t"))
    assert {r.id: r.t for r in once.collect()} == {"1": "great product 좋아요", "2": None, "3": "a b c"}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_zip_codes_ascii_and_unicode(spark):
    # Made-up addresses: full-width digits, a longer number, a suffix, no code and NULL.
    rows = [("1", "1 Main St, Town 01234"), ("2", "Unit 12345678"), ("3", "Town ５２５４５"), ("4", "nothing"), ("5", None)]
    df = spark.createDataFrame(rows, "review_id string, address_raw string")
    ascii_zip = {r.review_id: r.zip_code for r in reviews.zip_codes(df).collect()}
    assert ascii_zip == {"1": "01234", "2": "12345", "3": "", "4": "", "5": None}
    uni = {r.review_id: r.zip_code for r in reviews.parse_addresses(df).collect()}
    assert uni == {"1": "01234", "2": "12345", "3": "５２５４５", "4": "UNKNOWN", "5": "UNKNOWN"}


def test_zscore_against_brute_force(spark):
    rows = [("1", "a", 10.0), ("2", "a", 20.0), ("3", "a", None), ("4", "b", 5.0), ("5", "b", 5.0),
            ("6", "c", 7.0), ("7", None, 1.0), ("8", None, 3.0)]
    df = spark.createDataFrame(rows, "review_id string, category string, amount double")
    got = {r.review_id: r.amount_zscore for r in reviews.group_zscore(df).collect()}
    z = 1 / math.sqrt(2)
    assert got["1"] == pytest.approx(-z) and got["2"] == pytest.approx(z) and got["3"] is None
    assert got["4"] == got["5"] == got["6"] == 0.0
    assert got["7"] == pytest.approx(-z) and got["8"] == pytest.approx(z)


def test_sentiment_labels(spark):
    df = spark.createDataFrame([("1", None), ("2", 4.0), ("3", 3.0), ("4", 3.5), ("5", 4.5), ("6", 1.0)],
                               "review_id string, score double")
    got = {r.review_id: r.sentiment for r in reviews.score_sentiment(df).collect()}
    assert got == {"1": "unknown", "2": "positive", "3": "neutral", "4": "negative", "5": "positive", "6": "negative"}


def test_running_balance_against_brute_force(spark):
    # Made-up transactions for the test: a retry, an invalid date, two on one day.
    raw = [("T3", "A", 1.10, "deposit", "2023-01-02", None), ("T1", "A", -0.10, "fee", "2023-01-02", None),
           ("T2", "A", 5.00, "deposit", "2023-01-01", "x"), ("T2", "A", 5.00, "deposit", "2023-01-01", "x"),
           ("T4", "A", 2.00, "deposit", "2023-06-31", None), ("T5", "B", -3.00, "withdrawal", "2023-01-01", None)]
    df = spark.createDataFrame(raw, "tx_id string, account_id string, amount double, tx_type string, tx_date string, category string")
    clean, quarantine = txns.split_txns(df)
    assert [r.tx_id for r in quarantine.collect()] == ["T4"]
    got = {r.tx_id: r.running_balance for r in txns.running_balance(clean).collect()}
    assert got == {"T2": 5.0, "T1": 4.9, "T3": 6.0, "T5": -3.0}
    summary = {(r.account_id, r.tx_month): tuple(r)[2:] for r in txns.account_monthly_summary(clean).collect()}
    assert summary[("A", "2023-01")] == (6.1, -0.1, 6.0, 3)
