"""Like/dislike preference model: id indexes, ALS fit, predictions and errors.

The model learns the 0/1 label (three and four stars count as liked), not the
stars. Ids get dense integer indexes from a distributed numbering, never from a
label list held on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from review_insights.functions import binary_label, dot
from review_insights.operators.blocks import RECOMMENDATIONS, unseen_in_block
from review_insights.operators.ordering import global_positions
from review_insights.operators.sampling import (
    PREFERENCE_SEED,
    balance,
    preference_labels,
    unit_sql,
    with_unit,
)
from review_insights.operators.splits import spread
from review_insights.workspace import cut_lineage, ensure_package_on_workers

TRAIN_UPPER = 0.6
TEST_LOWER = 0.8
#: (rank, regularization) pairs that tuning compares.
SETTINGS = [(rank, reg) for rank in (12, 24) for reg in (0.03, 0.1, 0.3)]
#: Vectors of one kind that one task scores against the other kind's.
REVIEWER_BLOCK = 4096
PRODUCT_BLOCK = 16384


def factors_of(factors: DataFrame, kind: str, id_col: str) -> DataFrame:
    """Factor rows of one kind (``reviewer`` or ``product``) keyed by ``id_col``."""
    return factors.where(F.col("kind") == kind).select(F.col("subject_id").alias(id_col), "features")


def drop_cold(predictions: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Remove predictions that are NaN or null, which come from ids unseen in training."""
    p = F.col(prediction)
    return predictions.where(p.isNotNull() & ~F.isnan(p))


def predict_preferences(reviews: DataFrame, factors: DataFrame) -> DataFrame:
    """Dot product of reviewer and product factors for every rated review whose
    two ids both have factors; rows with an unseen id are left out."""
    rows = preference_labels(reviews)
    rf = factors_of(factors, "reviewer", "reviewerID").withColumnRenamed("features", "rf")
    pf = factors_of(factors, "product", "asin").withColumnRenamed("features", "pf")
    joined = rows.join(rf, "reviewerID", "inner").join(pf, "asin", "inner")
    return joined.select("reviewerID", "asin", "label", dot("rf", "pf").alias("prediction"))


def reviewer_recommendations(
    reviews: DataFrame,
    factors: DataFrame,
    k: int = 10,
    reviewer_block: int = REVIEWER_BLOCK,
    product_block: int = PRODUCT_BLOCK,
) -> DataFrame:
    """For every reviewer with factors, the ``k`` products with factors that they haven't reviewed and would like best.

    Reviewers and products are cut into blocks by hash. Each pair of blocks is one
    task's matrix product, of which only ``k`` products a reviewer leave the task. A
    reviewer's own products travel with them, block by block, so that even the busiest
    reviewer's list is no longer than a block.
    """
    ensure_package_on_workers(reviews.sparkSession)

    def vectors(kind: str, id_col: str, name: str) -> DataFrame:
        rows = factors_of(factors, kind, id_col).where(F.col(id_col).isNotNull() & F.col("features").isNotNull())
        return rows.groupBy(id_col).agg(F.min("features").alias(name))

    reviewers, products = vectors("reviewer", "reviewerID", "rf"), vectors("product", "asin", "pf")
    n_rows = {row.kind: row["count"] for row in factors.groupBy("kind").count().collect()}
    reviewer_blocks = max(1, -(-n_rows.get("reviewer", 0) // reviewer_block))
    product_blocks = max(1, -(-n_rows.get("product", 0) // product_block))

    def block(id_col: str, blocks: int):
        return F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    seen = (
        reviews.select("reviewerID", "asin", block("asin", product_blocks).alias("pblock"))
        .groupBy("reviewerID", "pblock")
        .agg(F.collect_set("asin").alias("seen"))
    )
    left = (
        reviewers.withColumn("pblock", every(product_blocks))
        .join(seen, ["reviewerID", "pblock"], "left")
        .withColumn("rblock", block("reviewerID", reviewer_blocks))
    )
    right = products.withColumn("pblock", block("asin", product_blocks)).withColumn("rblock", every(reviewer_blocks))
    keys = ["rblock", "pblock"]
    best = (
        spread(left, keys)
        .groupBy(*keys)
        .cogroup(spread(right, keys).groupBy(*keys))
        .applyInPandas(lambda r, p: unseen_in_block(r, p, k), RECOMMENDATIONS)
    )
    order = Window.partitionBy("reviewerID").orderBy(F.col("score").desc(), F.col("asin").asc())
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def preference_parts(reviews: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Labeled rated reviews split by the seeded hash: train (u < 0.6),
    validation and test (u >= 0.8)."""
    rated = reviews.where(F.col("overall").isNotNull())
    labeled = rated.select("reviewerID", "asin", "unixReviewTime", binary_label("overall").alias("label"))
    rows = with_unit(labeled, PREFERENCE_SEED)
    u = F.col("u")
    parts = (u < TRAIN_UPPER, (u >= TRAIN_UPPER) & (u < TEST_LOWER), u >= TEST_LOWER)
    return tuple(rows.where(part).drop("u") for part in parts)


def preference_split(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training and the test part, for jobs that choose no settings."""
    train, _, test = preference_parts(reviews)
    return train, test


def rmse(predictions: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row: ``n`` scored rows and their root mean squared error against the
    label, after dropping cold (NaN or null) predictions."""
    scored = drop_cold(predictions, prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2))).alias("rmse"),
    )


def _baselines(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: mean label of the balanced and plain training part, and the
    test RMSE of each as a constant prediction."""
    means = train.agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )
    k = F.greatest(F.lit(1), F.coalesce(F.floor(F.try_divide(F.col("pos"), F.col("neg"))), F.lit(1)))
    means = means.select(
        F.try_divide(F.col("pos"), F.col("pos") + k * F.col("neg")).cast("double").alias("mean_balanced"),
        F.try_divide(F.col("pos"), F.col("pos") + F.col("neg")).cast("double").alias("mean_unbalanced"),
    ).withColumn("_one", F.lit(1))
    # One row of label counts, also for an empty test part.
    tested = test.agg(
        F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros")
    ).withColumn("_one", F.lit(1))

    def error(mean: str):
        squares = F.col("ones") * F.pow(F.col(mean) - 1, 2) + F.col("zeros") * F.pow(mean, F.lit(2))
        return F.sqrt(F.try_divide(squares, F.col("ones") + F.col("zeros")))

    return tested.join(F.broadcast(means), "_one").select(
        "mean_balanced",
        "mean_unbalanced",
        error("mean_balanced").alias("rmse_balanced"),
        error("mean_unbalanced").alias("rmse_unbalanced"),
    )


def mean_baseline(reviews: DataFrame) -> DataFrame:
    """Constant-prediction baselines: balanced and plain mean training label and
    the test RMSE of each."""
    train, test = preference_split(reviews)
    return _baselines(train, test).select("mean_balanced", "rmse_balanced", "mean_unbalanced", "rmse_unbalanced")


def prediction_rmse(reviews: DataFrame, factors: DataFrame) -> DataFrame:
    """Held-out RMSE of exported factors next to the balanced constant baseline."""
    train, test = preference_split(reviews)
    rf = factors_of(factors, "reviewer", "reviewerID").withColumnRenamed("features", "rf")
    pf = factors_of(factors, "product", "asin").withColumnRenamed("features", "pf")
    scored = (
        test.join(rf, "reviewerID", "left")
        .join(pf, "asin", "left")
        .withColumn("prediction", F.when(F.col("rf").isNotNull() & F.col("pf").isNotNull(), dot("rf", "pf")))
    )
    model = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count("prediction").alias("n_scored"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("model_rmse"),
    ).withColumn("_one", F.lit(1))
    base = _baselines(train, test).select(F.col("rmse_balanced").alias("baseline_rmse")).withColumn("_one", F.lit(1))
    return model.join(F.broadcast(base), "_one").select("n_test", "n_scored", "model_rmse", "baseline_rmse")


def id_index(reviews: DataFrame) -> DataFrame:
    """Dense 0-based indexes of reviewers and products over rated reviews, most
    frequent first, ties by id in code-point order."""
    rated = reviews.where(F.col("overall").isNotNull())
    counts = (
        rated.select(F.lit("reviewer").alias("kind"), F.col("reviewerID").alias("id"))
        .unionByName(rated.select(F.lit("product").alias("kind"), F.col("asin").alias("id")))
        .groupBy("kind", "id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = global_positions(counts, [F.col("n").desc(), F.col("id").asc()], "idx", groups=["kind"], start=0)
    return ranked.select("kind", "id", "n", F.col("idx").cast("int").alias("idx"))


def _indexed(rows: DataFrame, index: DataFrame) -> DataFrame:
    users = index.where(F.col("kind") == "reviewer").select(F.col("id").alias("reviewerID"), F.col("idx").alias("user"))
    items = index.where(F.col("kind") == "product").select(F.col("id").alias("asin"), F.col("idx").alias("item"))
    return rows.join(users, "reviewerID", "inner").join(items, "asin", "inner")


def fit_preferences(
    train: DataFrame,
    rank: int = 24,
    max_iter: int = 15,
    reg: float = 0.1,
    seed: int = PREFERENCE_SEED,
):
    """Explicit-feedback ALS on the 0/1 label of indexed rows (``user``, ``item``)."""
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        seed=seed,
        implicitPrefs=False,
        userCol="user",
        itemCol="item",
        ratingCol="label",
        coldStartStrategy="drop",
        nonnegative=False,
    )
    return als.fit(train)


def export_factors(model, index: DataFrame) -> DataFrame:
    """Reviewer and product factors keyed by their original string ids."""
    users = index.where(F.col("kind") == "reviewer").select("id", F.col("idx").alias("uid"), "kind")
    items = index.where(F.col("kind") == "product").select("id", F.col("idx").alias("uid"), "kind")
    u = model.userFactors.join(users, model.userFactors["id"] == users["uid"]).select(
        users["id"].alias("subject_id"), "kind", "features"
    )
    p = model.itemFactors.join(items, model.itemFactors["id"] == items["uid"]).select(
        items["id"].alias("subject_id"), "kind", "features"
    )
    return u.unionByName(p).select("subject_id", "kind", F.col("features").cast("array<float>").alias("features"))


def train_preference_model(reviews: DataFrame, rank: int = 24, max_iter: int = 15, reg: float = 0.1):
    """Index ids, split, balance and fit. Returns (model, index, train, test).

    The balanced training rows are persisted for the fit and released after.
    """
    index = id_index(reviews)
    train, test = preference_split(reviews)
    balanced = _indexed(balance(train), index).select("user", "item", F.col("label").cast("float").alias("label"))
    balanced = balanced.persist()
    try:
        model = fit_preferences(balanced, rank=rank, max_iter=max_iter, reg=reg)
    finally:
        balanced.unpersist()
    return model, index, train, test


def tune_preferences(
    reviews: DataFrame, settings: Sequence[tuple[int, float]] = SETTINGS, max_iter: int = 15
) -> tuple[DataFrame, DataFrame]:
    """Compare (rank, regularization) settings on the validation part.

    Returns (report, factors): one row per setting with its validation error, and
    the exported factors of the best one, whose test error the report gives too. Only
    rows whose reviewer and product both occur in the training part are scored.
    """
    index = cut_lineage(id_index(reviews))
    train, validation, test = preference_parts(reviews)
    columns = ["user", "item", F.col("label").cast("float").alias("label")]
    train, validation, test = (
        cut_lineage(_indexed(part, index).select(columns)) for part in (balance(train), validation, test)
    )
    tried = []
    for rank, reg in settings:
        model = fit_preferences(train, rank=rank, max_iter=max_iter, reg=reg)
        n, error = rmse(model.transform(validation)).first()
        # Without any scored row all settings tie.
        tried.append(((float("inf") if error is None else error, rank, -reg), (rank, reg, n, error), model))
    lowest, _, best = min(tried, key=lambda setting: setting[0])
    test_error = rmse(best.transform(test)).first()["rmse"]
    report = reviews.sparkSession.createDataFrame(
        [(*row, order == lowest, test_error if order == lowest else None) for order, row, _ in tried],
        "rank int, regularization double, n_validation long, validation_rmse double, chosen boolean, test_rmse double",
    )
    return report, export_factors(best, index)


def recommender_report(reviews: DataFrame, rank: int = 24, max_iter: int = 15, reg: float = 0.1):
    """Held-out model RMSE next to the balanced and plain constant baselines.

    Returns (report, factors): one row per metric, and the exported factors.
    """
    model, index, train, test = train_preference_model(reviews, rank, max_iter, reg)
    scored = model.transform(_indexed(test, index).select("user", "item", "label"))
    m = rmse(scored).select(
        F.col("rmse").alias("model_rmse"), F.col("n").cast("double").alias("n_test_scored"), F.lit(1).alias("_one")
    )
    b = _baselines(train, test).withColumn("_one", F.lit(1))
    wide = m.join(F.broadcast(b), "_one")
    report = wide.select(
        F.explode(
            F.array(
                F.struct(F.lit("model_rmse").alias("metric"), F.col("model_rmse").alias("value")),
                F.struct(F.lit("baseline_balanced_rmse").alias("metric"), F.col("rmse_balanced").alias("value")),
                F.struct(F.lit("baseline_unbalanced_rmse").alias("metric"), F.col("rmse_unbalanced").alias("value")),
                F.struct(F.lit("n_test_scored").alias("metric"), F.col("n_test_scored").alias("value")),
            )
        ).alias("m")
    ).select("m.metric", "m.value")
    return report, export_factors(model, index)


REVIEWER_RECOMMENDATIONS_SQL = """
with pairs as (
  select r.subject_id as reviewerID, p.subject_id as asin,
         list_dot_product(r.features::DOUBLE[], p.features::DOUBLE[]) as score
  from taste_factors r, taste_factors p
  where r.kind = 'reviewer' and p.kind = 'product'
    and not exists (select 1 from reviews v where v.reviewerID = r.subject_id and v.asin = p.subject_id))
select * from (select reviewerID, asin, score,
  row_number() over (partition by reviewerID order by score desc, asin) as rank from pairs)
where rank <= 10
"""

_LABELED = """(select reviewerID, asin, unixReviewTime, case when overall in (1, 2) then 0 else 1 end as label
  from reviews where overall is not null)"""

_SPLIT_SQL = f"""
l as (select *, {unit_sql(PREFERENCE_SEED)} as u from {_LABELED}),
tr as (select * from l where u < 0.6),
te as (select * from l where u >= 0.8),
b as (select count(*) filter (where label = 1) as pos, count(*) filter (where label = 0) as neg from tr),
m as (select pos / (pos + (case when neg = 0 then 1 else greatest(1, floor(pos / neg)) end) * neg) as mean_balanced,
             pos / (pos + neg) as mean_unbalanced from b)
"""

MEAN_BASELINE_SQL = f"""
with {_SPLIT_SQL}
select m.mean_balanced, sqrt(avg((m.mean_balanced - te.label) ^ 2)) as rmse_balanced,
       m.mean_unbalanced, sqrt(avg((m.mean_unbalanced - te.label) ^ 2)) as rmse_unbalanced
from te, m group by m.mean_balanced, m.mean_unbalanced
"""

PREDICT_PREFERENCES_SQL = f"""
select l.reviewerID, l.asin, l.label,
       list_dot_product(rf.features::DOUBLE[], pf.features::DOUBLE[]) as prediction
from {_LABELED} l
join taste_factors rf on rf.kind = 'reviewer' and rf.subject_id = l.reviewerID
join taste_factors pf on pf.kind = 'product' and pf.subject_id = l.asin
"""

PREDICTION_RMSE_SQL = f"""
with {_SPLIT_SQL},
s as (select te.label, list_dot_product(rf.features::DOUBLE[], pf.features::DOUBLE[]) as p
      from te left join taste_factors rf on rf.kind = 'reviewer' and rf.subject_id = te.reviewerID
              left join taste_factors pf on pf.kind = 'product' and pf.subject_id = te.asin)
select count(*) as n_test, count(p) as n_scored, sqrt(avg((p - label) ^ 2)) as model_rmse,
       (select sqrt(avg((m.mean_balanced - te.label) ^ 2)) from te, m) as baseline_rmse
from s
"""

ID_INDEX_SQL = """
with r as (select * from reviews where overall is not null),
c as (select 'reviewer' as kind, reviewerID as id, count(*) as n from r group by 2
      union all select 'product', asin, count(*) from r group by 2)
select kind, id, n, (row_number() over (partition by kind order by n desc, id) - 1)::INT as idx from c
"""
