"""Readers of department files as published, written here from the stored raw feed."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from review_insights.sources import ingest
from review_insights.sources.tables import Corpus


def test_department_files_keep_every_line(spark, sf_small, tmp_path):
    feed = Corpus(spark, sf_small).raw_feed
    files: dict[str, list[str]] = {}
    for row in feed.collect():
        files.setdefault(row.file_name, []).append(row.line)
    for nth, (name, lines) in enumerate(files.items()):
        # A department may also be a folder of files.
        parts = {tmp_path / name: lines} if nth % 2 else {tmp_path / name / f"part-{i}.gz": lines[i::2] for i in (0, 1)}
        for path, some in parts.items():
            path.parent.mkdir(exist_ok=True)
            with gzip.open(path, "wt", encoding="utf-8", newline="") as out:
                out.write("\n".join(some) + "\n")
    lines = ingest.department_lines(spark, str(tmp_path))
    expected = feed.select("file_name", F.explode(F.split("line", "\n")).alias("line"))
    assert lines.exceptAll(expected).count() == 0 and expected.exceptAll(lines).where("line <> ''").count() == 0
    for (good, bad), kind in ((ingest.stored_reviews(lines), "reviews_"), (ingest.stored_products(lines), "meta_")):
        theirs = lines.where(F.col("file_name").startswith(kind) & (F.trim("line") != ""))
        assert good.count() > 0 and good.count() + bad.count() == theirs.count()
        assert good.where(~F.col("source_file").startswith(kind) | F.col("asin").isNull()).count() == 0
