"""Properties: splits ignore partitioning, replication counts, global positions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from review_insights.operators import sampling

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.text(alphabet="ABCxyz09é", min_size=1, max_size=6)


@SETTINGS
@given(st.lists(st.tuples(ids, ids, st.integers(0, 2**40)), min_size=1, max_size=40), st.integers(1, 7))
def test_split_does_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "reviewerID string, asin string, unixReviewTime bigint")
    a = sampling.hash_split(df).select("reviewerID", "asin", "unixReviewTime", "part")
    b = sampling.hash_split(df.repartition(parts)).select("reviewerID", "asin", "unixReviewTime", "part")
    assert sorted(a.collect()) == sorted(b.collect())


@SETTINGS
@given(st.lists(st.integers(-2, 5), min_size=0, max_size=30))
def test_replicate_emits_at_least_one_copy(spark, copies):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(copies)], "id int, n int")
    out = sampling.replicate(df, F.col("n"))
    assert out.count() == sum(max(1, n) for n in copies)
    assert out.groupBy("id").agg(F.max("copy").alias("m")).where("m < 1").count() == 0


# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
TEXT = st.text(alphabet=st.sampled_from(list("aBcZ,.!'09éÉ👍|") + list(WHITE_SPACE)), max_size=30)


def python_tokens(text):
    if text is None:
        return []
    pieces, word = [], ""
    for ch in text.lower():
        if ch in WHITE_SPACE:
            if word:
                pieces.append(word)
            word = ""
        else:
            word += ch
    return pieces + ([word] if word else [])


def python_letters_only(text):
    return "".join(ch for ch in text if ("a" <= ch <= "z") or ("A" <= ch <= "Z") or ch in " \t\n\x0b\x0c\r")


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=20))
def test_tokens_split_on_unicode_whitespace(spark, texts):
    from review_insights.functions import letters_only, tokens

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(tokens("t").alias("k"), letters_only("t").alias("c")).collect()
    for text, row in zip(texts, rows):
        assert row.k == python_tokens(text)
        assert row.c == (None if text is None else python_letters_only(text))
