"""Ten hand-computed reviews and seven products, made up for the tests."""

from __future__ import annotations

from review_insights.schemas import PRODUCTS, REVIEWS, TASTE_FACTORS

FILE = "reviews_Home_and_Kitchen_5.json.gz"

# (review, reviewer, product, stars, useful votes, all votes, summary, body)
REVIEW_ROWS = [
    ("r01", "u1", "p1", 1.0, 3, 3, "Too noisy!", "Very noisy fan"),
    ("r02", "u1", "p2", 5.0, 1, 1, "Great fan", "Quiet and strong"),
    ("r03", "u2", "p1", 2.0, 0, 0, "Don't buy", "It is noisy, sadly"),
    ("r04", "u2", "p3", 5.0, 1, 3, "Great fan", "Works"),
    ("r05", "u3", "p1", 5.0, 9, 9, "Not bad", "Not noisy"),
    ("r06", "u3", "p2", 4.0, 0, 4, "Okay", "Fine"),
    ("r07", "u4", "p1", 3.0, 1, 1, "Meh", "NOISY at night"),
    ("r08", "u4", "p2", 5.0, 4, 4, "10/10", "Love it"),
    ("r09", "u5", "p4", 5.0, 1, 1, "Café grade", "Hot"),
    ("r10", "u5", "p3", 5.0, 2, 3, "Perfect", "Good"),
]

LINKED = {"also_bought": ["p9"], "also_viewed": None, "bought_together": None}

PRODUCT_ROWS = [
    ("p1", [["Home", "Fans"]], LINKED),
    ("p2", [["Office", "Fans"], ["Sale"]], LINKED),
    ("p3", [["Home", "Fans"]], None),
    ("p4", [["Home", "Kettles"], ["Home", "Fans"]], LINKED),
    ("p5", [["Home", "Fans"]], LINKED),
    ("p6", None, LINKED),
    ("p7", [[]], LINKED),
]

FACTOR_ROWS = [
    ("u1", "reviewer", [1.0, 0.0]),
    ("u3", "reviewer", [0.0, 1.0]),
    ("p1", "product", [1.0, 1.0]),
    ("p2", "product", [0.75, 0.25]),
]


def reviews(spark):
    rows = [
        (asin, [up, total], stars, body, "01 1, 2014", reviewer, f"Name {reviewer}", summary, 1388534400 + i, FILE)
        for i, (_, reviewer, asin, stars, up, total, summary, body) in enumerate(REVIEW_ROWS)
    ]
    return spark.createDataFrame(rows, REVIEWS)


def products(spark):
    rows = [(asin, f"Title {asin}", None, None, cats, rel, "meta_Home_and_Kitchen.json.gz") for asin, cats, rel in PRODUCT_ROWS]
    return spark.createDataFrame(rows, PRODUCTS)


def factors(spark):
    return spark.createDataFrame(FACTOR_ROWS, TASTE_FACTORS)


def requests(spark, word="noisy"):
    from datetime import datetime

    from review_insights.schemas import COMPLAINT_REQUESTS

    return spark.createDataFrame([(1, "p1", word, datetime(2014, 9, 1))], COMPLAINT_REQUESTS)
