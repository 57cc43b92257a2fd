"""The word index and partial profiles grow by deliveries and answer without the reviews."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from review_insights.operators import profile, rollup, text
from review_insights.sources.tables import Corpus

from corpus_checks import duck


@pytest.fixture
def halves(spark, odd_dir):
    reviews = Corpus(spark, odd_dir).reviews
    first = F.xxhash64(*reviews.columns) % 2 == 0
    return reviews.where(first), reviews.where(~first)


def test_profiles_of_two_deliveries_are_close_to_a_full_scan(spark, odd_dir, halves, tmp_path):
    folder = str(tmp_path / "profiles")
    for half in (*halves, halves[1]):
        rollup.add_reviews(half, folder)
    found = {tuple(r[:3]): r for r in rollup.profile_rollup(spark, folder).collect()}
    exact = duck(odd_dir).sql(rollup.PROFILE_ROLLUP_SQL).fetchall()
    assert len(found) == len(exact)
    for row in exact:
        assert tuple(found[row[:3]])[3:9] == pytest.approx(row[3:9])
        assert tuple(found[row[:3]])[9:] == pytest.approx(row[9:], rel=0.02)
    departments = {r.dataset_name: r.n_reviews for r in profile.dataset_profile(Corpus(spark, odd_dir).reviews).collect()}
    assert {k[1]: r.n_reviews for k, r in found.items() if k[0] == "department"} == departments
