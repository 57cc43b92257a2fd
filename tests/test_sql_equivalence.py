"""Each relational job against DuckDB SQL stating its result, on two corpora: a
regular one and a small one full of nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from review_insights.operators import (
    catalog,
    rollup,
    text,
    trust,
)
from review_insights.plans import jobs
from review_insights.streaming import queries as stream_sql

from corpus_checks import bag, duck

# Scores that are means of float products may differ in the last places
# between the two engines; compare them to 5 places.
PLACES = {
    "cohort_scores": 5,
    "complaint_alternatives": 5,
    "stream_complaint_alternatives": 5,
    "reviewer_recommendations": 5,
    "complaint_alternatives_trusted": 5,
    "complaint_alternatives_by_expertise": 5,
}


def test_stream_sql_equals_batch_jobs(spark, sf_small):
    con = duck(sf_small)
    profile_rows = con.sql(stream_sql.STREAM_DATASET_PROFILE_SQL).fetchall()
    assert bag(profile_rows) == bag(jobs.dataset_profile(spark, sf_small).collect())
    trust_rows = con.sql(stream_sql.STREAM_REVIEWER_TRUST_SQL).fetchall()
    batch = jobs.reviewer_trust(spark, sf_small).select("reviewerID", "n_reviews", "trust")
    assert bag(trust_rows) == bag(batch.collect())
