"""Text operators: the sentiment corpus, the count lexicon, body words and cohorts.

Body words are matched by exploding each review's distinct tokens and joining
on (product, word). The join key spreads a popular product's reviews over all
its words, so no task has to hold one product's whole review set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from review_insights.functions import binary_label, has_letter, letters_only, tokens
from review_insights.operators.trust import product_popularity, requested_products

POLAR_RATINGS = (1.0, 2.0, 5.0)


def fill_reviewer_names(reviews: DataFrame, placeholder: str = "Unknown") -> DataFrame:
    """Null reviewer names become ``placeholder``; other names are untouched."""
    return reviews.na.fill({"reviewerName": placeholder})


def sentiment_corpus(reviews: DataFrame) -> DataFrame:
    """Polar reviews (1, 2 or 5 stars) with a 0/1 label and a letters-only summary.

    Rows whose cleaned summary is null or blank are dropped.
    """
    cleaned = reviews.where(F.col("overall").isin(*POLAR_RATINGS)).select(
        "reviewerID",
        "asin",
        "unixReviewTime",
        binary_label("overall").alias("label"),
        letters_only("summary").alias("summary"),
    )
    return cleaned.where(has_letter("summary"))


def summary_lexicon(corpus: DataFrame) -> DataFrame:
    """Per distinct summary token: occurrences, occurrences in positive rows and
    the smoothed probabilities ``(positives + 1) / (n + 2)`` and its complement."""
    words = corpus.select(F.explode(tokens("summary")).alias("word"), "label")
    counts = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("positives")
    )
    pos = (F.col("positives") + F.lit(1.0)) / (F.col("n") + F.lit(2.0))
    return counts.select("word", "n", "positives", pos.alias("pos_prob"), (F.lit(1.0) - pos).alias("neg_prob"))


def count_lexicon(reviews: DataFrame) -> DataFrame:
    """The count lexicon of the reviews' own sentiment corpus."""
    return summary_lexicon(sentiment_corpus(reviews))


def product_body_words(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct body tokens (uncleaned) of the reviews of the given products."""
    rows = reviews.join(products.select("asin"), "asin", "left_semi")
    return rows.select("asin", F.explode(F.array_distinct(tokens("reviewText"))).alias("word")).distinct()


def product_word_scores(reviews: DataFrame, requests: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Distinct body words of each requested product found in the lexicon, with
    their negative probability; unknown words drop out."""
    words = product_body_words(reviews, requested_products(requests))
    return words.join(lexicon.select("word", "neg_prob"), "word", "inner").select("asin", "word", "neg_prob")


def _top_words(scores: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("asin").orderBy(F.col("neg_prob").desc(), F.col("word").asc())
    return scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def complaint_words(
    reviews: DataFrame, requests: DataFrame, lexicon: DataFrame, k: int = 30
) -> DataFrame:
    """Per requested product, the ``k`` body words with the highest negative probability."""
    return _top_words(product_word_scores(reviews, requests, lexicon), k).select(
        "asin", "rank", "word", "neg_prob"
    )


#: Tasks that count phrases, for each shuffle partition: counted phrases take many times the space of their texts.
PHRASE_TASKS = 4
#: Products with more polar reviews than this have their phrases counted by many tasks.
REVIEWS_AT_ONCE = 10_000


def _phrase_counts(rows: DataFrame) -> DataFrame:
    """How many reviews of each product hold a phrase of two neighbouring words, and how many of them complain."""
    words = rows.select("asin", (F.col("overall") < 5).cast("int").alias("bad"), tokens("reviewText").alias("t"))
    behind = F.slice("t", 2, F.size("t"))
    pairs = F.zip_with(F.slice("t", 1, F.size(behind)), behind, lambda a, b: F.concat_ws(" ", a, b))
    phrases = words.select("asin", "bad", F.explode(F.array_distinct(pairs)).alias("phrase"))
    return phrases.groupBy("asin", "phrase").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("bad").cast("long").alias("n_complaints")
    )


def complaint_phrases(reviews: DataFrame, requests: DataFrame, k: int = 30) -> DataFrame:
    """Per requested product, the ``k`` phrases of two neighbouring words that most signal a complaint.

    Polar reviews (1, 2 or 5 stars) count once for each phrase they hold.

    Few reviews of a product share a phrase, so reviews move to one task for each product before they
    become phrases. Only the phrases of products with very many reviews move one by one.
    """
    tasks = PHRASE_TASKS * int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    polar = reviews.where(F.col("overall").isin(*POLAR_RATINGS)).select("asin", "overall", "reviewText")
    # Dealt alike, products and reviews need no second shuffle if Spark doesn't broadcast the products.
    products = requested_products(requests.repartition(tasks, "asin"))
    sizes = polar.groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    large = F.broadcast(sizes.where(F.col("n") > REVIEWS_AT_ONCE).join(products, "asin", "left_semi").select("asin"))
    others = polar.join(large, "asin", "left_anti").join(products, "asin", "left_semi").repartition(tasks, "asin")
    counts = _phrase_counts(others).unionByName(_phrase_counts(polar.join(large, "asin", "left_semi")))
    good = (F.col("n_reviews") - F.col("n_complaints") + F.lit(1.0)) / (F.col("n_reviews") + F.lit(2.0))
    order = Window.partitionBy("asin").orderBy(F.col("neg_prob").desc(), F.col("phrase").asc())
    ranked = counts.withColumn("neg_prob", F.lit(1.0) - good).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("asin", "rank", "phrase", "n_reviews", "n_complaints", "neg_prob")


def auto_complaint_requests(reviews: DataFrame, lexicon: DataFrame, n_products: int = 10) -> DataFrame:
    """Requests made from the data: the ``n_products`` most reviewed products,
    each with its most negative body word."""
    top = product_popularity(reviews).orderBy(F.col("n_reviews").desc(), F.col("asin").asc()).limit(n_products)
    return worst_words(reviews, top, lexicon)


def worst_words(reviews: DataFrame, products: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The most negative body word of each of ``products`` (``asin``), ties by word ascending."""
    words = product_body_words(reviews, products)
    scored = words.join(lexicon.select("word", "neg_prob"), "word", "inner")
    return _top_words(scored, 1).select("asin", "word", "neg_prob")


def polar_words(lexicon: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most positive and ``k`` most negative words side by side by rank."""
    pos_order = [F.col("pos_prob").desc(), F.col("word").asc()]
    neg_order = [F.col("neg_prob").desc(), F.col("word").asc()]
    pos = lexicon.orderBy(*pos_order).limit(k)
    neg = lexicon.orderBy(*neg_order).limit(k)
    # Each window below sees at most k rows, after the limits.
    pos = pos.select(
        F.row_number().over(Window.orderBy(*pos_order)).alias("rank"),
        F.col("word").alias("positive_word"),
        "pos_prob",
    )
    neg = neg.select(
        F.row_number().over(Window.orderBy(*neg_order)).alias("rank"),
        F.col("word").alias("negative_word"),
        "neg_prob",
    )
    return pos.join(neg, "rank", "full_outer").select(
        "rank", "positive_word", "pos_prob", "negative_word", "neg_prob"
    )


def summary_word_scores(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean lexicon ``pos_prob`` over the cleaned, lower-cased tokens of each
    distinct summary; summaries without a lexicon token get no row."""
    distinct = rows.select("summary").where(F.col("summary").isNotNull()).distinct()
    words = distinct.select("summary", F.explode(tokens(letters_only("summary"))).alias("word"))
    scored = words.join(lexicon.select("word", "pos_prob"), "word", "inner")
    return scored.groupBy("summary").agg(F.avg("pos_prob").alias("pos_prob"))


def polar_summaries(
    reviews: DataFrame, requests: DataFrame, lexicon: DataFrame, k: int = 5
) -> DataFrame:
    """Per requested product, its ``k`` highest (``pos``) and ``k`` lowest
    (``neg``) scoring review summaries; equal summaries collapse after the cut."""
    rows = reviews.join(requested_products(requests), "asin", "left_semi").select("asin", "summary")
    scored = rows.join(summary_word_scores(rows, lexicon), "summary", "inner")
    return top_and_bottom(scored, k).select("asin", "side", "summary", "pos_prob").distinct()


def top_and_bottom(scored: DataFrame, k: int) -> DataFrame:
    """Rows ranked ``k`` highest (side ``pos``) and ``k`` lowest (side ``neg``) by
    ``pos_prob`` per product, ties by summary ascending."""
    hi = Window.partitionBy("asin").orderBy(F.col("pos_prob").desc(), F.col("summary").asc())
    lo = Window.partitionBy("asin").orderBy(F.col("pos_prob").asc(), F.col("summary").asc())
    pos = scored.withColumn("r", F.row_number().over(hi)).where(F.col("r") <= k).withColumn("side", F.lit("pos"))
    neg = scored.withColumn("r", F.row_number().over(lo)).where(F.col("r") <= k).withColumn("side", F.lit("neg"))
    return pos.unionByName(neg).drop("r")


def review_tokens(reviews: DataFrame, requests: DataFrame, clean: bool = False) -> DataFrame:
    """Body tokens of each reviews row of the requested products; ``clean``
    first deletes everything but ASCII letters and whitespace."""
    rows = reviews.join(requested_products(requests), "asin", "left_semi")
    body = letters_only("reviewText") if clean else F.col("reviewText")
    return rows.select("reviewerID", "asin", tokens(body).alias("tokens"))


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``w`` = lower-cased, trimmed word; null or empty words dropped."""
    w = F.lower(F.trim(F.col("word")))
    return requests.select("request_id", "asin", w.alias("w")).where(F.col("w").isNotNull() & (F.col("w") != ""))


def cohort_rows(reviews: DataFrame, requests: DataFrame, *more: str) -> DataFrame:
    """One row per (distinct requested product and word, matching reviews row), with ``more`` of its columns.

    A review matches when its body tokens contain the word exactly. Each review
    meets the words asked about its product as one array, and only tokens among
    them become rows, so long bodies don't turn into a row per word.
    """
    wanted = normalized_requests(requests).groupBy("asin").agg(F.collect_set("w").alias("words"))
    found = F.array_intersect(tokens("reviewText"), F.col("words"))
    return reviews.join(wanted, "asin").select("asin", F.explode(found).alias("w"), "reviewerID", *more)


def word_cohort(reviews: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, the authors of the product's reviews whose body holds
    the complaint word; a reviewer with two matching rows appears twice."""
    matches = cohort_rows(reviews, requests)
    return normalized_requests(requests).join(matches, ["asin", "w"], "inner").select("request_id", "reviewerID")


#: Words that one task follows; a count is off by less than 4 / TRACKED_WORDS of all tokens.
TRACKED_WORDS = 50_000


def approx_complaint_word_counts(reviews: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Frequent words of one- and two-star bodies, with estimated counts.

    One pass with a sketch of frequent items: what leaves a task is bounded by the
    sketch, not by the task's vocabulary. Words whose estimate reaches ``min_share``
    of all such tokens are kept.
    """
    words = reviews.where(F.col("overall").isin(1.0, 2.0)).select(F.explode(tokens("reviewText")).alias("word"))
    most = int(2 / min_share)
    counted = words.agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(word, {most}, {TRACKED_WORDS})").alias("top")
    )
    return (
        counted.select("total", F.inline("top"))
        .where(F.col("count") >= F.col("total") * min_share)
        .select(F.col("item").alias("word"), F.col("count").cast("double").alias("est_count"))
    )


TOKENS_SQL = (
    "list_filter(string_split_regex(lower({c}), "
    "'[\\s\\x{{0b}}\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}"
    "\\x{{202f}}\\x{{205f}}\\x{{3000}}]+'), lambda x: x <> '')"
)


def tokens_sql(c: str) -> str:
    return f"coalesce({TOKENS_SQL.format(c=c)}, [])"


CLEAN_SQL = "regexp_replace(summary, '[^A-Za-z \\t\\n\\x0B\\f\\r]', '', 'g')"

CORPUS_SQL = f"""
select reviewerID, asin, unixReviewTime,
       case when overall in (1, 2) then 0 else 1 end as label,
       {CLEAN_SQL} as summary
from reviews
where overall in (1, 2, 5) and regexp_matches({CLEAN_SQL}, '[A-Za-z]')
"""

SENTIMENT_CORPUS_SQL = CORPUS_SQL

LEXICON_SQL = f"""
with corpus as ({CORPUS_SQL}),
w as (select unnest({tokens_sql('summary')}) as word, label from corpus)
select word, count(*) as n, sum(label) as positives,
       (sum(label) + 1) / (count(*) + 2) as pos_prob, 1 - (sum(label) + 1) / (count(*) + 2) as neg_prob
from w group by word
"""

SUMMARY_LEXICON_SQL = LEXICON_SQL

FILL_REVIEWER_NAMES_SQL = """
select asin, reviewerID, coalesce(reviewerName, 'Unknown') as reviewerName, unixReviewTime, summary
from reviews
"""

PRODUCT_WORD_SCORES_SQL = f"""
with lex as ({LEXICON_SQL}),
words as (select distinct asin, unnest({tokens_sql('reviewText')}) as word from reviews
          where asin in (select asin from complaint_requests))
select asin, word, neg_prob from words join lex using (word)
"""

COMPLAINT_WORDS_SQL = f"""
with s as ({PRODUCT_WORD_SCORES_SQL}),
r as (select *, row_number() over (partition by asin order by neg_prob desc, word) as rank from s)
select asin, rank, word, neg_prob from r where rank <= 30
"""

COMPLAINT_PHRASES_SQL = f"""
with t as (select asin, overall, {tokens_sql('reviewText')} as t from reviews
           where overall in (1, 2, 5) and asin in (select asin from complaint_requests)),
p as (select asin, overall,
             unnest(list_distinct(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]))) as phrase from t),
c as (select asin, phrase, count(*) as n_reviews, count(*) filter (where overall < 5) as n_complaints from p group by 1, 2),
s as (select *, 1 - (n_reviews - n_complaints + 1) / (n_reviews + 2) as neg_prob from c),
r as (select *, row_number() over (partition by asin order by neg_prob desc, phrase) as rank from s)
select asin, rank, phrase, n_reviews, n_complaints, neg_prob from r where rank <= 30
"""

AUTO_COMPLAINT_REQUESTS_SQL = f"""
with lex as ({LEXICON_SQL}),
top as (select asin from reviews group by asin order by count(*) desc, asin limit 10),
words as (select distinct asin, unnest({tokens_sql('reviewText')}) as word from reviews
          where asin in (select asin from top)),
s as (select asin, word, neg_prob from words join lex using (word)),
r as (select *, row_number() over (partition by asin order by neg_prob desc, word) as rank from s)
select asin, word, neg_prob from r where rank = 1
"""

POLAR_WORDS_SQL = f"""
with lex as ({LEXICON_SQL}),
p as (select row_number() over (order by pos_prob desc, word) as rank, word, pos_prob from lex),
n as (select row_number() over (order by neg_prob desc, word) as rank, word, neg_prob from lex)
select coalesce(p.rank, n.rank) as rank, p.word as positive_word, p.pos_prob,
       n.word as negative_word, n.neg_prob
from (select * from p where rank <= 100) p full outer join (select * from n where rank <= 100) n
  on p.rank = n.rank
"""

POLAR_SUMMARIES_SQL = f"""
with lex as ({LEXICON_SQL}),
rows as (select asin, summary from reviews where asin in (select asin from complaint_requests)
         and summary is not null),
ds as (select distinct summary from rows),
tok as (select summary, unnest({tokens_sql(CLEAN_SQL)}) as word from ds),
sc as (select summary, avg(pos_prob) as pos_prob from tok join lex using (word) group by summary),
x as (select asin, summary, pos_prob from rows join sc using (summary)),
hi as (select *, 'pos' as side, row_number() over (partition by asin order by pos_prob desc, summary) as r from x),
lo as (select *, 'neg' as side, row_number() over (partition by asin order by pos_prob asc, summary) as r from x)
select distinct asin, side, summary, pos_prob from
  (select * from hi where r <= 5 union all select * from lo where r <= 5)
"""

REVIEW_TOKENS_SQL = f"""
select reviewerID, asin, {tokens_sql('reviewText')} as tokens from reviews
where asin in (select asin from complaint_requests)
"""

WORD_COHORT_SQL = f"""
with q as (select request_id, asin, lower(trim(word)) as w from complaint_requests
           where word is not null and lower(trim(word)) <> '')
select q.request_id, r.reviewerID from q join reviews r on r.asin = q.asin
where list_contains({tokens_sql('r.reviewText')}, q.w)
"""
