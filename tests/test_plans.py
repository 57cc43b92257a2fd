"""Plan checks: Python runs only for page parsing and block scoring, scans read
only the needed columns, and per-group top-k keeps its group limit."""

from __future__ import annotations

import re

import pytest

from review_insights.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "complaint_alternatives_trusted",
        "cohort_scores",
        "trusted_opinions",
        "complaint_words",
        "dataset_profile",
        "word_cohort",
    ],
)
def test_no_python_evaluation(spark, sf_small, name):
    text = plan(getattr(jobs, name)(spark, sf_small))
    assert "PythonUDF" not in text and "EvalPython" not in text and "MapInPandas" not in text


def test_flagship_scores_in_blocks(spark, sf_small):
    df = jobs.complaint_alternatives(spark, sf_small)
    df.collect()
    text = plan(df)
    assert "FlatMapCoGroupsInPandas" in text
    assert "EvalPython" not in text and "MapInPandas" not in text


def test_cohort_scan_reads_only_needed_columns(spark, sf_small):
    df = jobs.cohort_scores(spark, sf_small)
    df.collect()
    assert "ReadSchema: struct<asin:string,reviewText:string,reviewerID:string>" in plan(df)


def test_per_group_top_k_keeps_its_group_limit(spark, sf_small):
    df = jobs.trusted_opinions(spark, sf_small)
    df.collect()
    assert "WindowGroupLimit" in plan(df)


def test_pages_use_one_arrow_pass(spark, sf_small):
    text = plan(jobs.page_reviews(spark, sf_small))
    assert text.count("MapInPandas") == 1


@pytest.mark.parametrize(
    "name",
    [
        "rank_datasets",
        "profile_comparison_matrix",
        "catalog_by_category",
        "id_index",
        "trusted_opinions",
        "complaint_words",
        "category_rating_profile",
        "reviewer_category_affinity",
    ],
)
def test_no_single_partition_step(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    df.collect()
    assert "SinglePartition" not in plan(df)


def test_scored_pairs_do_not_move(spark, sf_small):
    """Every pair is a result row, so nothing may be shuffled after scoring."""
    text = plan(jobs.cohort_scores(spark, sf_small))
    assert 0 < text.index("aggregate(zip_with") < text.index("Exchange")


@pytest.mark.parametrize("name", ["category_peers", "complaint_alternatives", "reviewer_recommendations"])
def test_blocks_keep_their_partitions(spark, sf_small, name):
    """Blocks are small but make many pairs; merged by size, one task would get them all."""
    assert "REPARTITION_BY_NUM" in plan(getattr(jobs, name)(spark, sf_small))


def test_reviews_move_before_they_become_phrases(spark, sf_small):
    """A row for each phrase takes many times the space of its review."""
    df = jobs.complaint_phrases(spark, sf_small)
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    assert "Generate explode" in final and not re.search(r"hashpartitioning\(asin#\d+, phrase#\d+", final)
