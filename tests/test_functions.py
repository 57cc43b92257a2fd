"""Column functions on single values, including the awkward ones."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from review_insights.functions import (
    binary_label,
    dataset_name,
    dot,
    has_token,
    helpfulness,
    leaf_category,
    letters_only,
    percent_label,
    sanitize,
    tokens,
    unit_hash,
)
from review_insights.operators.sampling import unit_sql


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "pair, expected",
    [([3, 3], 0.75), ([0, 0], 0.0), (None, 0.0), ([4], 0.0), ([5, 2], 5 / 3), ([1, 2, 3], 0.0), ([1, -1], 0.0)],
)
def test_helpfulness(spark, pair, expected):
    assert one(spark, helpfulness, pair, "array<bigint>") == pytest.approx(expected)


@pytest.mark.parametrize("stars, label", [(1.0, 0), (2.0, 0), (3.0, 1), (4.0, 1), (5.0, 1), (None, None)])
def test_binary_label(spark, stars, label):
    assert one(spark, binary_label, stars, "double") == label


def test_letters_only_keeps_ascii_letters_and_whitespace(spark):
    assert one(spark, letters_only, "Don't  buy\tit! 10/10 Café 👍", "string") == "Dont  buy\tit  Caf "


def test_tokens(spark):
    assert one(spark, tokens, "NOISY, fan  at\nnight  ", "string") == ["noisy,", "fan", "at", "night"]
    assert one(spark, tokens, None, "string") == []
    assert one(spark, tokens, "", "string") == []


@pytest.mark.parametrize(
    "cats, leaf",
    [([["Home", "Fans"]], "Fans"), ([["Office", "Fans"], ["Sale"]], "Fans"), ([[]], None), ([], None), (None, None)],
)
def test_leaf_category(spark, cats, leaf):
    assert one(spark, leaf_category, cats, "array<array<string>>") == leaf


def test_dataset_name(spark):
    assert one(spark, dataset_name, "reviews_Home_and_Kitchen_5.json.gz", "string") == "Home and Kitchen"


@pytest.mark.parametrize("share, text", [(0.0491, "4%"), (0.29, "28%"), (0.6, "60%"), (1.0, "100%"), (None, None)])
def test_percent_label_truncates(spark, share, text):
    assert one(spark, percent_label, share, "double") == text


def test_sanitize(spark):
    assert one(spark, sanitize, "a|b\u0000c", "string") == "a?b?c"


def test_dot(spark):
    df = spark.createDataFrame([([1.0, 2.0], [0.5, 0.25])], "a array<float>, b array<float>")
    assert df.select(dot("a", "b").alias("d")).first().d == pytest.approx(1.0)


def test_unit_hash_matches_duckdb(spark):
    keys = [("A1", "0001234567", 1388534400), ("Zé", "B00X", 0)]
    df = spark.createDataFrame(keys, "reviewerID string, asin string, unixReviewTime bigint")
    got = [r.u for r in df.select(unit_hash(5436, "reviewerID", "asin", "unixReviewTime").alias("u")).collect()]
    con = duckdb.connect()
    con.execute("create table t(reviewerID varchar, asin varchar, unixReviewTime bigint)")
    con.executemany("insert into t values (?, ?, ?)", keys)
    expected = [r[0] for r in con.sql(f"select {unit_sql(5436)} from t").fetchall()]
    assert got == pytest.approx(expected, abs=0, rel=1e-15)
    assert all(0 <= u < 1 for u in got)


def test_has_token_is_exact(spark):
    df = spark.createDataFrame([(["noisy,", "fan"],)], "t array<string>")
    row = df.select(has_token("t", "noisy").alias("a"), has_token("t", "noisy,").alias("b")).first()
    assert (row.a, row.b) == (False, True)


def test_rmse_drops_cold_predictions(spark):
    from review_insights.operators.recommend import rmse

    df = spark.createDataFrame([(1.0, 1), (0.0, 1), (float("nan"), 0), (None, 0)], "prediction double, label int")
    (row,) = rmse(df).collect()
    assert row.n == 2 and row.rmse == pytest.approx((0.5) ** 0.5)


def test_drop_stop_words_keeps_repeats(spark):
    from review_insights.operators.sentiment import drop_stop_words

    df = spark.createDataFrame([(["not", "a", "great", "great", "fan"],)], "tokens array<string>")
    assert drop_stop_words(df).first().terms == ["great", "great", "fan"]
