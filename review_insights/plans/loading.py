"""From a folder of published department files to a corpus and its comparison with earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from review_insights.operators import profile
from review_insights.sources import ingest, metrics
from review_insights.sources.tables import Corpus


def department_files_report(spark: SparkSession, files_dir: str, metrics_dir: str, out_dir: str) -> DataFrame:
    """Load department files into ``out_dir/corpus`` and compare their profiles with those saved in ``metrics_dir``.

    One row per department of the files and one per saved row. The same table is written
    as CSV to ``out_dir/matrix``, under the short header of saved metrics.
    """
    ingest.load_department_files(spark, files_dir, f"{out_dir}/corpus")
    fresh = profile.fresh_profiles(Corpus(spark, f"{out_dir}/corpus").reviews).drop("engine")
    saved = metrics.read_profiles(spark, metrics_dir)
    matrix = profile.format_profiles(profile.merge_profiles(fresh, saved))
    metrics.write_profiles(matrix, f"{out_dir}/matrix", short_names=True)
    return metrics.read_profiles(spark, f"{out_dir}/matrix", formatted=True)
