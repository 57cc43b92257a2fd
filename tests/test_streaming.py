"""Streaming jobs resume from their checkpoints and end equal to the batch forms.

The landing folder gets a copy of the review file, then the same file again
under a second name, as a repeated delivery would; after the restart every row
of both copies counts once per copy.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from review_insights.operators import profile, trust
from review_insights.sources.tables import read_table
from review_insights.streaming import jobs as streams


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def rounded(df):
    return df.select([F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_streams_restart_and_match_batch(spark, sf_small):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, state = os.path.join(base, "landing"), os.path.join(base, "state")
    os.makedirs(landing)
    source = os.path.join(sf_small, "reviews.parquet")
    shutil.copy(source, os.path.join(landing, "part-0.parquet"))
    first = streams.reviewer_trust_stream(spark, landing, f"{state}/trust")
    reviews = read_table(spark, sf_small, "reviews")
    assert same(rounded(first), rounded(trust.reviewer_trust(reviews).select("reviewerID", "n_reviews", "trust")))

    shutil.copy(source, os.path.join(landing, "part-1.parquet"))
    both = reviews.unionByName(reviews)
    again = streams.reviewer_trust_stream(spark, landing, f"{state}/trust")
    assert same(rounded(again), rounded(trust.reviewer_trust(both).select("reviewerID", "n_reviews", "trust")))

    prof = streams.dataset_profile_stream(spark, landing, f"{state}/profile")
    assert same(rounded(prof), rounded(profile.dataset_profile(both)))

    monthly = streams.monthly_product_reviews_stream(spark, landing, f"{state}/monthly")
    assert monthly.agg(F.sum("n_reviews")).first()[0] == both.count()
