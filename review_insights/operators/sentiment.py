"""Summary sentiment classifier: TF-IDF features and logistic regression.

The pipeline is MLlib's: whitespace tokens, English stop words removed, hashed
term counts, IDF weights and an elastic-net logistic regression. Scoring keeps
every summary in the executors; only the model's coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.functions import class_probability, letters_only, tokens
from review_insights.operators.sampling import SENTIMENT_SEED, balance, class_balance, test_part, train_part
from review_insights.operators.text import sentiment_corpus, top_and_bottom
from review_insights.operators.trust import product_popularity, requested_products

NUM_FEATURES = 120000
REG_PARAM = 0.3
ELASTIC_NET = 0.01


def sentiment_pipeline(
    num_features: int = NUM_FEATURES,
    reg: float = REG_PARAM,
    elastic_net: float = ELASTIC_NET,
    text_col: str = "summary",
) -> Pipeline:
    """Tokens, stop-word removal, hashed term frequencies, IDF, logistic regression."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=r"(?U)\s+", gaps=True, toLowercase=True),
            StopWordsRemover(inputCol="_words", outputCol="_terms"),
            HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features),
            IDF(inputCol="_tf", outputCol="_features"),
            LogisticRegression(
                featuresCol="_features",
                labelCol="label",
                regParam=reg,
                elasticNetParam=elastic_net,
                family="binomial",
                probabilityCol="_probability",
                rawPredictionCol="_raw",
                predictionCol="_prediction",
            ),
        ]
    )


def drop_stop_words(df: DataFrame, input_col: str = "tokens", output_col: str = "terms") -> DataFrame:
    """Remove MLlib's default English stop words from a token array column;
    repeated words and their order are kept."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col).transform(df)


def fit_sentiment(corpus: DataFrame, **params) -> PipelineModel:
    """Fit the classifier on labeled summaries (``summary``, ``label``)."""
    rows = corpus.select("summary", F.col("label").cast("double").alias("label")).persist()
    try:
        return sentiment_pipeline(**params).fit(rows)
    finally:
        rows.unpersist()


def score(model: PipelineModel, df: DataFrame, text_col: str = "summary") -> DataFrame:
    """Add ``pos_prob``, the predicted probability of a positive summary."""
    scored = model.transform(df.withColumnRenamed(text_col, "summary") if text_col != "summary" else df)
    out = scored.withColumn("pos_prob", class_probability("_probability", 1))
    return out.drop("_words", "_terms", "_tf", "_features", "_probability", "_raw", "_prediction")


def roc_auc(scored: DataFrame, score_col: str = "pos_prob", label_col: str = "label") -> float:
    """Exact area under the ROC curve (every distinct score is a threshold)."""
    rows = scored.select(F.col(score_col).alias("s"), F.col(label_col).cast("double").alias("l"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="l", metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(rows)


def balanced_model(reviews: DataFrame):
    """Fit on the balanced training part; returns (model, corpus, train)."""
    corpus = sentiment_corpus(reviews)
    train = train_part(corpus, SENTIMENT_SEED)
    model = fit_sentiment(balance(train))
    return model, corpus, train


def sentiment_model_fit(reviews: DataFrame, model_path: str | None = None):
    """Fit on the balanced training part and score the held-out part.

    The fitted model is saved at ``model_path`` when given.
    """
    model, corpus, _ = balanced_model(reviews)
    if model_path:
        model.save(model_path)
    test = test_part(corpus, SENTIMENT_SEED)
    return score(model, test).select("reviewerID", "asin", "unixReviewTime", "label", "pos_prob")


def word_lexicon(model: PipelineModel, corpus: DataFrame) -> DataFrame:
    """Each distinct lower-cased token of the corpus's cleaned summaries scored
    as a one-word summary."""
    words = corpus.select(F.explode(tokens("summary")).alias("word")).distinct()
    scored = score(model, words.withColumn("summary", F.col("word")))
    return scored.select("word", "pos_prob", (F.lit(1.0) - F.col("pos_prob")).alias("neg_prob"))


def unbalanced_model(reviews: DataFrame) -> PipelineModel:
    """The classifier fitted on the whole polar corpus, without balancing."""
    return fit_sentiment(sentiment_corpus(reviews))


def summary_scores(
    reviews: DataFrame, requests: DataFrame, model: PipelineModel | None = None, clean: bool = False
) -> DataFrame:
    """Positive probability of every summary of the requested products, scored
    raw unless ``clean`` applies the training corpus's letters-only cleaning."""
    model = model or unbalanced_model(reviews)
    rows = reviews.join(requested_products(requests), "asin", "left_semi").where(F.col("summary").isNotNull())
    text = letters_only("summary") if clean else F.col("summary")
    rows = rows.select("asin", "reviewerID", "overall", F.col("summary").alias("_original"), text.alias("summary"))
    scored = score(model, rows)
    return scored.select("asin", "reviewerID", "overall", F.col("_original").alias("summary"), "pos_prob")


def sentiment_report(reviews: DataFrame, model_path: str | None = None):
    """Always-positive baselines and held-out AUC from one training run.

    Returns (report, lexicon): one row per metric and the learned word lexicon.
    """
    model, corpus, train = balanced_model(reviews)
    if model_path:
        model.save(model_path)
    auc = roc_auc(score(model, test_part(corpus, SENTIMENT_SEED)))
    b = class_balance(train)
    pos, neg, k = F.col("positives"), F.col("negatives"), F.col("k")
    report = b.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("baseline_balanced").alias("metric"),
                    F.try_divide(pos, pos + k * neg).cast("double").alias("value"),
                ),
                F.struct(
                    F.lit("baseline_unbalanced").alias("metric"),
                    F.try_divide(pos, pos + neg).cast("double").alias("value"),
                ),
                F.struct(F.lit("test_auc").alias("metric"), F.lit(float(auc)).alias("value")),
            )
        ).alias("m")
    ).select("m.metric", "m.value")
    return report, word_lexicon(model, corpus)


def incoming_sentiment(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Positive probability of the summaries of newly arrived reviews, as written.

    ``lines`` are parsed feed lines (``sources.ingest.review_lines``); invalid
    lines and those without a summary are left out.
    """
    arrived = lines.where(F.col("ok") & F.col("j.summary").isNotNull())
    rows = arrived.select("line_id", "j.asin", "o.overall", "j.summary")
    return score(model, rows).select("line_id", "asin", "overall", "summary", "pos_prob")


def product_digest(reviews: DataFrame, n_products: int = 5, k: int = 5, model: PipelineModel | None = None):
    """Most positive and most negative summaries of the most reviewed products,
    weighted for a word cloud: ``pos_prob`` on the positive side and
    ``1 - pos_prob`` on the negative side."""
    model = model or unbalanced_model(reviews)
    top = product_popularity(reviews).orderBy(F.col("n_reviews").desc(), F.col("asin").asc()).limit(n_products)
    return digest_of(reviews, top, model, k)


def digest_of(reviews: DataFrame, products: DataFrame, model: PipelineModel, k: int = 5) -> DataFrame:
    """The weighted ``k`` most positive and ``k`` most negative summaries of each of ``products`` (``asin``)."""
    rows = reviews.join(products.select("asin"), "asin", "left_semi").where(F.col("summary").isNotNull())
    scored = score(model, rows.select("asin", "summary"))
    sides = top_and_bottom(scored, k).select("asin", "side", "summary", "pos_prob").distinct()
    weight = F.when(F.col("side") == "pos", F.col("pos_prob")).otherwise(F.lit(1.0) - F.col("pos_prob"))
    return sides.withColumn("weight", weight)
