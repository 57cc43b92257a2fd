"""What the incremental jobs must equal once everything has arrived, as DuckDB SQL."""

from review_insights.operators.profile import DATASET_PROFILE_SQL
from review_insights.operators.trust import HELPFULNESS_SQL

STREAM_DATASET_PROFILE_SQL = DATASET_PROFILE_SQL

STREAM_REVIEWER_TRUST_SQL = f"""
select reviewerID, count(*) as n_reviews, sum({HELPFULNESS_SQL}) as trust from reviews group by reviewerID
"""

STREAM_MONTHLY_PRODUCT_REVIEWS_SQL = """
select asin, date_trunc('month', make_timestamp(unixReviewTime * 1000000)) as month, count(*) as n_reviews,
       count(overall) as n_rated, avg(overall) as mean_rating
from reviews group by 1, 2
"""

REVIEW_DEDUP_MERGE_SQL = "select distinct * from reviews"
