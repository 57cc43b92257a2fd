"""Product-review analytics on Spark.

Profiles review corpora, scores reviewers by the helpfulness votes they got,
mines sentiment words and summaries, factorizes like/dislike preferences, and
recommends same-category alternatives to a product from the predicted tastes of
the reviewers who complained about a given flaw.
"""

__version__ = "0.1.0"
