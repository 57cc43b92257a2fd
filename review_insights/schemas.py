"""Explicit schemas of the inputs, so no read ever infers types."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_REVIEW_FIELDS = [
    "asin",
    "helpful",
    "overall",
    "reviewText",
    "reviewTime",
    "reviewerID",
    "reviewerName",
    "summary",
    "unixReviewTime",
]

RAW_REVIEW = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("helpful", T.ArrayType(T.LongType())),
        T.StructField("overall", T.DoubleType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
    ]
)

REVIEWS = T.StructType(RAW_REVIEW.fields + [T.StructField("source_file", T.StringType())])

RELATED = T.StructType(
    [
        T.StructField("also_bought", T.ArrayType(T.StringType())),
        T.StructField("also_viewed", T.ArrayType(T.StringType())),
        T.StructField("bought_together", T.ArrayType(T.StringType())),
    ]
)

RAW_PRODUCT = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("brand", T.StringType()),
        T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("related", RELATED),
    ]
)

PRODUCTS = T.StructType(RAW_PRODUCT.fields + [T.StructField("source_file", T.StringType())])

PROFILE = T.StructType(
    [
        T.StructField("dataset_name", T.StringType()),
        T.StructField("share_1", T.DoubleType()),
        T.StructField("share_2", T.DoubleType()),
        T.StructField("share_3", T.DoubleType()),
        T.StructField("share_4", T.DoubleType()),
        T.StructField("share_5", T.DoubleType()),
        T.StructField("number_of_reviews", T.LongType()),
        T.StructField("reviews_per_product", T.DoubleType()),
        T.StructField("reviews_per_reviewer", T.DoubleType()),
    ]
)

SAVED_PROFILE = T.StructType(PROFILE.fields + [T.StructField("engine", T.StringType())])

FORMATTED_PROFILE = T.StructType(
    [T.StructField("dataset_name", T.StringType())]
    + [T.StructField(f"share_{k}", T.StringType()) for k in range(1, 6)]
    + PROFILE.fields[6:]
)

TASTE_FACTORS = T.StructType(
    [
        T.StructField("subject_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

COMPLAINT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

PRODUCT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

RAW_FEED = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "reviews": REVIEWS,
    "products": PRODUCTS,
    "saved_profiles": SAVED_PROFILE,
    "taste_factors": TASTE_FACTORS,
    "complaint_requests": COMPLAINT_REQUESTS,
    "product_pages": PRODUCT_PAGES,
    "raw_feed": RAW_FEED,
}
