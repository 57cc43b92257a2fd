"""Batch jobs over a corpus folder: each takes ``(spark, data_dir)`` and returns
the job's result as a DataFrame.

``data_dir`` holds one Parquet table per name (``reviews``, ``products``,
``complaint_requests``, ``taste_factors``, ``saved_profiles``, ``product_pages``,
``raw_feed``). Jobs that write (models, tables, CSV files) put their output in
a new folder under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_insights.operators import (
    alternatives,
    catalog,
    category_tree,
    certainty,
    links,
    newcomers,
    pages,
    profile,
    recommend,
    rollup,
    sampling,
    scorecard,
    sentiment,
    text,
    trends,
    trust,
    word_index,
)
from review_insights.sources import delimited, ingest, layouts, metrics, review_table
from review_insights.sources.tables import Corpus
from review_insights.streaming import jobs as streams
from review_insights.workspace import cut_lineage, new_folder

#: Reviews found on product pages are a department of their own.
PAGE_REVIEWS = "reviews_Product_Pages_5.json.gz"


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return trust.reviewer_activity(Corpus(spark, data_dir).reviews)


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return trust.product_popularity(Corpus(spark, data_dir).reviews)


def reviewer_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    return trust.reviewer_helpfulness(Corpus(spark, data_dir).reviews)


def reviewer_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    return trust.reviewer_trust(Corpus(spark, data_dir).reviews)


def trusted_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trust.trusted_reviewers(trust.reviewer_trust(Corpus(spark, data_dir).reviews))


def trusted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return trust.trusted_reviews(c.reviews, c.complaint_requests)


def trusted_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return trust.trusted_opinions(c.reviews, c.complaint_requests)


def trusted_opinions_top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return trust.trusted_opinions_top_product(Corpus(spark, data_dir).reviews)


def trusted_share_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return trust.trusted_share_per_product(Corpus(spark, data_dir).reviews)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return trust.top_products(c.reviews, c.products)


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trust.top_reviewers(Corpus(spark, data_dir).reviews)


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.product_ratings(Corpus(spark, data_dir).reviews)


def best_and_worst_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.best_and_worst_products(Corpus(spark, data_dir).reviews)


def corpus_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return profile.corpus_cardinalities(c.reviews, c.products)


def reviews_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.reviews_per_product(Corpus(spark, data_dir).reviews)


def reviews_per_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.reviews_per_reviewer(Corpus(spark, data_dir).reviews)


def rating_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_shares(Corpus(spark, data_dir).reviews)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_profile(Corpus(spark, data_dir).reviews)


def merge_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return profile.merge_profiles(profile.fresh_profiles(c.reviews), c.saved_profiles)


def format_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.format_profiles(Corpus(spark, data_dir).saved_profiles)


def rank_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rank_datasets(Corpus(spark, data_dir).saved_profiles)


def approx_corpus_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_corpus_cardinalities(Corpus(spark, data_dir).reviews)


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_review_length_quantiles(Corpus(spark, data_dir).reviews)


def approx_complaint_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.approx_complaint_word_counts(Corpus(spark, data_dir).reviews)


def complete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.complete_products(Corpus(spark, data_dir).products)


def product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return catalog.product_details(c.products, c.complaint_requests)


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.product_categories(Corpus(spark, data_dir).products)


def reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return catalog.reviewed_products(c.products, c.reviews)


def category_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return catalog.category_review_counts(c.reviews, c.products)


def category_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return catalog.category_rating_profile(c.reviews, c.products)


def reviewed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return catalog.reviewed_catalog(c.products, c.reviews)


def category_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return catalog.category_peers(c.reviews, c.products, c.complaint_requests)


def catalog_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_by_category(Corpus(spark, data_dir).products)


def fill_reviewer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.fill_reviewer_names(Corpus(spark, data_dir).reviews).select(
        "asin", "reviewerID", "reviewerName", "unixReviewTime", "summary"
    )


def sentiment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.sentiment_corpus(Corpus(spark, data_dir).reviews)


def summary_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.count_lexicon(Corpus(spark, data_dir).reviews)


def product_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return text.product_word_scores(c.reviews, c.complaint_requests, text.count_lexicon(c.reviews))


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return text.complaint_words(c.reviews, c.complaint_requests, text.count_lexicon(c.reviews))


def auto_complaint_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = Corpus(spark, data_dir).reviews
    return text.auto_complaint_requests(reviews, text.count_lexicon(reviews))


def polar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.polar_words(text.count_lexicon(Corpus(spark, data_dir).reviews))


def polar_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return text.polar_summaries(c.reviews, c.complaint_requests, text.count_lexicon(c.reviews))


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return text.review_tokens(c.reviews, c.complaint_requests)


def word_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return text.word_cohort(c.reviews, c.complaint_requests)


def complaint_word_index(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Add the reviews to the word index in ``index_dir`` and return all its entries.

    The index lies in a new folder under the checkpoint folder by default. Reviews that it holds already are
    left out. The cohorts of the complaint requests, looked up in the index, are written next to it.
    """
    c, folder = Corpus(spark, data_dir), new_folder(spark, "word-index")
    index_dir = index_dir or f"{folder}/index"
    word_index.add_reviews(c.reviews, index_dir)
    index = word_index.read_index(spark, index_dir)
    word_index.word_cohort(index, c.complaint_requests).write.parquet(f"{folder}/cohorts")
    return word_index.entries(index)


def complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return text.complaint_phrases(c.reviews, c.complaint_requests)


def category_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return category_tree.category_tree_report(c.products, c.reviews)


def linked_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return links.linked_alternatives(c.products, c.complaint_requests)


def profile_rollup(spark: SparkSession, data_dir: str, profiles_dir: str | None = None) -> DataFrame:
    """Add the reviews' partial profile to those in ``profiles_dir`` and put all totals together from these.

    The profiles lie in a new folder under the checkpoint folder by default.
    """
    folder = profiles_dir or new_folder(spark, "partial-profiles")
    rollup.add_reviews(Corpus(spark, data_dir).reviews, folder)
    return rollup.profile_rollup(spark, folder)


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = text.sentiment_corpus(Corpus(spark, data_dir).reviews)
    return sampling.hash_split(corpus).select("reviewerID", "asin", "unixReviewTime", "u", "part")


def _sentiment_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.train_part(text.sentiment_corpus(Corpus(spark, data_dir).reviews))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.class_balance(_sentiment_train(spark, data_dir))


def balanced_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.balance(_sentiment_train(spark, data_dir)).select(
        "reviewerID", "asin", "unixReviewTime", "label", "summary", "copy"
    )


def positive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.positive_baseline(_sentiment_train(spark, data_dir))


def preference_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.preference_labels(Corpus(spark, data_dir).reviews)


def predict_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return recommend.predict_preferences(c.reviews, c.taste_factors)


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.mean_baseline(Corpus(spark, data_dir).reviews)


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return recommend.prediction_rmse(c.reviews, c.taste_factors)


def id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.id_index(Corpus(spark, data_dir).reviews)


def cohort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return alternatives.cohort_scores(c.reviews, c.products, c.taste_factors, c.complaint_requests)


def complaint_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return alternatives.complaint_alternatives(c.reviews, c.products, c.taste_factors, c.complaint_requests)


def alternatives_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return alternatives.alternatives_backtest(c.reviews, c.products, c.taste_factors, c.complaint_requests)


def complaint_alternatives_by_expertise(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return alternatives.complaint_alternatives_by_expertise(
        c.reviews, c.products, c.taste_factors, c.complaint_requests
    )


def complaint_alternatives_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return alternatives.complaint_alternatives_trusted(
        c.reviews, c.products, c.taste_factors, c.complaint_requests
    )


def reviewer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reviewer's ten best products among those they haven't reviewed."""
    c = Corpus(spark, data_dir)
    return recommend.reviewer_recommendations(c.reviews, c.taste_factors)


def new_reviewer_recommendations(spark: SparkSession, data_dir: str, save_to: str | None = None) -> DataFrame:
    """The ten best products for each reviewer whom the saved preference model doesn't know.

    Their factors are saved in ``save_to`` in the form of the model's own, by default in a new
    folder under the checkpoint folder.
    """
    c = Corpus(spark, data_dir)
    found = cut_lineage(newcomers.new_reviewer_factors(c.reviews, c.taste_factors))
    as_saved = found.withColumn("features", F.col("features").cast("array<float>"))
    as_saved.write.parquet(save_to or new_folder(spark, "new-reviewer-factors"))
    return newcomers.recommend_to_newcomers(c.reviews, c.taste_factors, found)


def model_comparison_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return certainty.model_comparison_interval(c.reviews, c.taste_factors)


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and products are stored by product first; the scores are totals and a join of these tables."""
    c, folder = Corpus(spark, data_dir), new_folder(spark, "by-product")
    scored = layouts.save_by_product(scorecard.scored_reviews(c.reviews), f"{folder}/reviews")
    listed = layouts.save_by_product(scorecard.listed_products(c.products), f"{folder}/products")
    return scorecard.product_scorecard(scored, listed)


def recent_trusted_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews are stored for look-ups by reviewer, rating and time first, and read from there."""
    stored = layouts.save_for_lookups(Corpus(spark, data_dir).reviews, new_folder(spark, "review-lookups"))
    return scorecard.recent_trusted_complaints(stored)


def alternatives_from_reviews(spark: SparkSession, data_dir: str, save_to: str | None = None) -> DataFrame:
    """From reviews and product metadata alone to alternatives for what people complain about most.

    Fits both models, takes the worst word of each of the ten most reviewed complete products
    as a complaint, and answers it. The tables ``lexicon``, ``factors``, ``alternatives`` and
    ``digest`` (what reviewers say about each first alternative) are written to ``save_to``,
    by default a new folder under the checkpoint folder.
    """
    c, folder = Corpus(spark, data_dir), save_to or new_folder(spark, "alternatives")
    model, corpus, _ = sentiment.balanced_model(c.reviews)
    lexicon = _saved(sentiment.word_lexicon(model, corpus), f"{folder}/lexicon")
    preferences, index, _, _ = recommend.train_preference_model(c.reviews)
    factors = _saved(recommend.export_factors(preferences, index), f"{folder}/factors")
    top = trust.top_products(c.reviews, c.products).where(F.col("scope") == "complete").select("asin")
    # At most ten rows, read by every later step.
    complaints = cut_lineage(text.worst_words(c.reviews, top, lexicon).select("asin", "word"))
    requests = complaints.withColumn("request_id", F.col("asin"))
    answers = alternatives.complaint_alternatives(c.reviews, c.products, factors, requests)
    answers = answers.join(requests, "request_id").select("asin", "word", "candidate_asin", "score", "rank")
    answers = _saved(answers, f"{folder}/alternatives")
    first = answers.where(F.col("rank") == 1).select(F.col("candidate_asin").alias("asin")).distinct()
    sentiment.digest_of(c.reviews, first, model).write.parquet(f"{folder}/digest")
    return answers


def _saved(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def preference_model_fit(spark: SparkSession, data_dir: str, save_to: str | None = None) -> DataFrame:
    """Fit the preference model and return its exported factors, saved as a Parquet
    table in ``save_to``, by default a new folder under the checkpoint folder."""
    model, index, _, _ = recommend.train_preference_model(Corpus(spark, data_dir).reviews)
    return _saved(recommend.export_factors(model, index), save_to or new_folder(spark, "preference-factors"))


def preference_model_tuning(spark: SparkSession, data_dir: str, save_to: str | None = None) -> DataFrame:
    """Compare settings of the preference model on the validation part; the best model's
    factors are saved in ``save_to``, by default a new folder under the checkpoint folder."""
    report, factors = recommend.tune_preferences(Corpus(spark, data_dir).reviews)
    factors.write.parquet(save_to or new_folder(spark, "preference-factors"))
    return report


def recommender_report(spark: SparkSession, data_dir: str, save_to: str | None = None) -> DataFrame:
    """Model RMSE next to constant baselines; the factors are saved as a table."""
    report, factors = recommend.recommender_report(Corpus(spark, data_dir).reviews)
    factors.write.parquet(save_to or new_folder(spark, "preference-factors"))
    return report


def sentiment_model_fit(spark: SparkSession, data_dir: str, save_to: str | None = None) -> DataFrame:
    """Held-out scores of the balanced sentiment classifier; the model is saved in
    ``save_to``, by default a new folder under the checkpoint folder."""
    path = save_to or new_folder(spark, "sentiment-model")
    return sentiment.sentiment_model_fit(Corpus(spark, data_dir).reviews, path)


def incoming_review_sentiment(
    spark: SparkSession, data_dir: str, save_to: str | None = None, saved_model: str | None = None
) -> DataFrame:
    """Positive probability of the summaries of reviews in the raw feed.

    Fits the classifier on the stored reviews, saves it in ``save_to`` and scores with what
    was saved. With ``saved_model``, the folder of an earlier fit, nothing is fitted.
    """
    c = Corpus(spark, data_dir)
    if saved_model is None:
        saved_model = save_to or new_folder(spark, "sentiment-model")
        model, _, _ = sentiment.balanced_model(c.reviews)
        model.save(saved_model)
    return sentiment.incoming_sentiment(PipelineModel.load(saved_model), ingest.review_lines(c.raw_feed))


def word_lexicon(spark: SparkSession, data_dir: str, saved_model: str | None = None) -> DataFrame:
    """Every summary word's polarity, by a new fit or by the model saved in ``saved_model``."""
    reviews = Corpus(spark, data_dir).reviews
    if saved_model is None:
        model, corpus, _ = sentiment.balanced_model(reviews)
    else:
        model, corpus = PipelineModel.load(saved_model), text.sentiment_corpus(reviews)
    return sentiment.word_lexicon(model, corpus)


def summary_scores(spark: SparkSession, data_dir: str, saved_model: str | None = None) -> DataFrame:
    """Scores of the requested products' summaries, by a new fit or by a saved model."""
    c = Corpus(spark, data_dir)
    return sentiment.summary_scores(c.reviews, c.complaint_requests, saved_model and PipelineModel.load(saved_model))


def sentiment_report(spark: SparkSession, data_dir: str, save_to: str | None = None) -> DataFrame:
    """Baselines and AUC; ``model`` and ``lexicon`` are saved in ``save_to``, by default
    a new folder under the checkpoint folder."""
    folder = save_to or new_folder(spark, "sentiment-report")
    report, lexicon = sentiment.sentiment_report(Corpus(spark, data_dir).reviews, f"{folder}/model")
    lexicon.write.parquet(f"{folder}/lexicon")
    return report


def product_digest(spark: SparkSession, data_dir: str, saved_model: str | None = None) -> DataFrame:
    """Telling summaries of the most reviewed products, by a new fit or by a saved model."""
    return sentiment.product_digest(
        Corpus(spark, data_dir).reviews, model=saved_model and PipelineModel.load(saved_model)
    )


def _parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_pages(Corpus(spark, data_dir).product_pages)


def page_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_products(_parsed_pages(spark, data_dir))


def page_rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_rating_histograms(_parsed_pages(spark, data_dir))


def page_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_reviews(_parsed_pages(spark, data_dir))


def page_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_review_text(_parsed_pages(spark, data_dir))


def page_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_failures(_parsed_pages(spark, data_dir))


def page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every stored page once and write the page-product, page-review and
    failure tables; returns one summary row per page from the written tables."""
    folder = new_folder(spark, "page-extraction")
    parsed = cut_lineage(_parsed_pages(spark, data_dir))
    pages.page_products(parsed).write.parquet(f"{folder}/products")
    reviews = pages.page_reviews(parsed).join(pages.page_review_text(parsed), ["page_id", "pos"], "left")
    reviews.write.parquet(f"{folder}/reviews")
    pages.page_failures(parsed).write.parquet(f"{folder}/failures")
    products = spark.read.parquet(f"{folder}/products")
    counts = spark.read.parquet(f"{folder}/reviews").groupBy("page_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    failures = spark.read.parquet(f"{folder}/failures")
    return (
        products.join(counts, "page_id", "left")
        .join(failures, "page_id", "left")
        .select("page_id", "asin", "name", "price", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), "error")
    )


def page_reviews_to_corpus(spark: SparkSession, data_dir: str, save_to: str | None = None) -> DataFrame:
    """Add the reviews on stored pages to the corpus; returns the new ones.

    ``save_to``, by default a new folder under the checkpoint folder, gets the tables ``reviews`` (all of the corpus
    and the new ones) and ``rejected`` (blocks that lack a product, an author or a date).
    """
    c, folder = Corpus(spark, data_dir), save_to or new_folder(spark, "enlarged-corpus")
    new, rejected = pages.new_page_reviews(_parsed_pages(spark, data_dir), c.reviews)
    new = cut_lineage(new)
    day = F.date_format(F.timestamp_seconds("unixReviewTime"), "MM d, yyyy")
    stored = new.withColumns({"reviewTime": day, "source_file": F.lit(PAGE_REVIEWS)})
    c.reviews.unionByName(stored, allowMissingColumns=True).write.parquet(f"{folder}/reviews.parquet")
    rejected.write.parquet(f"{folder}/rejected.parquet")
    return new


def raw_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw feed; reviews, quarantine and products are written as tables."""
    return ingest.ingest_raw_feed(Corpus(spark, data_dir).raw_feed, new_folder(spark, "raw-feed"))


def delimited_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reviews as pipe-delimited CSV and read the export back, typed."""
    path = new_folder(spark, "delimited-reviews")
    delimited.export_delimited(Corpus(spark, data_dir).reviews, path)
    return delimited.read_delimited(spark, path)


def review_table_build(
    spark: SparkSession, data_dir: str, table_name: str = "reviews_by_department", path: str | None = None
) -> DataFrame:
    """Store all corpora as one department-partitioned, product-clustered table.

    Give a durable ``path``; by default the table lies in a new folder under the checkpoint folder.
    """
    folder = path or new_folder(spark, "review-table")
    return review_table.save_review_table(Corpus(spark, data_dir).reviews, table_name, folder)


def corpus_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every department of the review files in one scan; the raw and
    the formatted metrics are written as CSV files with a header."""
    folder = new_folder(spark, "corpus-profiles")
    fresh = profile.fresh_profiles(Corpus(spark, data_dir).reviews).drop("engine")
    metrics.write_profiles(fresh, f"{folder}/metrics")
    saved = metrics.read_profiles(spark, f"{folder}/metrics")
    formatted = profile.format_profiles(saved)
    metrics.write_profiles(formatted, f"{folder}/formatted")
    return metrics.read_profiles(spark, f"{folder}/formatted", formatted=True).orderBy(
        F.col("number_of_reviews").desc(), F.col("dataset_name").asc()
    )


def profile_comparison_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh and saved profiles, formatted and ranked; written as CSV with a header."""
    c = Corpus(spark, data_dir)
    merged = profile.merge_profiles(profile.fresh_profiles(c.reviews), c.saved_profiles)
    matrix = profile.comparison_matrix(merged)
    path = new_folder(spark, "comparison-matrix")
    metrics.write_profiles(matrix, path)
    return matrix


def reviewer_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return trends.reviewer_category_affinity(c.reviews, c.products)


def product_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.product_rating_trend(Corpus(spark, data_dir).reviews)


def department_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.department_monthly_profile(Corpus(spark, data_dir).reviews)


def reviewer_trust_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.reviewer_trust_history(Corpus(spark, data_dir).reviews)


def duplicate_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.duplicate_review_report(Corpus(spark, data_dir).reviews)


def stream_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews table read as a stream, from the first file on, into department profiles."""
    return streams.dataset_profile_stream(spark, f"{data_dir}/reviews.parquet", new_folder(spark, "stream-state"))


def stream_reviewer_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews table read as a stream into every reviewer's trust."""
    return streams.reviewer_trust_stream(spark, f"{data_dir}/reviews.parquet", new_folder(spark, "stream-state"))


def stream_monthly_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews table read as a stream into monthly counts and ratings of products."""
    return streams.monthly_product_reviews_stream(
        spark, f"{data_dir}/reviews.parquet", new_folder(spark, "stream-state")
    )


def stream_raw_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed read as a stream into stored reviews and a quarantine."""
    return streams.raw_feed_stream(spark, f"{data_dir}/raw_feed.parquet", new_folder(spark, "stream-state"))


def stream_complaint_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint requests read as a stream, each batch answered from the other tables as they stand."""
    return streams.complaint_alternatives_stream(
        spark, f"{data_dir}/complaint_requests.parquet", data_dir, new_folder(spark, "stream-state")
    )


def review_dedup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews table merged, file by file as it arrives, into a table of distinct rows."""
    return streams.merge_stream(spark, f"{data_dir}/reviews.parquet", new_folder(spark, "stream-state"))
