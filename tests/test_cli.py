"""The command line runs a job and writes its result."""

from __future__ import annotations

import tempfile

from review_insights.__main__ import batch_jobs, main
from review_insights.plans import jobs


def test_lists_every_job():
    assert "complaint_alternatives" in batch_jobs() and "dataset_profile" in batch_jobs()


def test_run_writes_parquet(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/top"
    main(["run", "top_reviewers", sf_small, "--out", out])
    written = spark.read.parquet(out)
    assert sorted(written.collect()) == sorted(jobs.top_reviewers(spark, sf_small).collect())
