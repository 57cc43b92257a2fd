"""Operators that learn from, compare or weigh whole tables, and the pipeline of all stages."""

import math
import os
import random

import pytest
from odd_documents import ODD_SCHEMA, odd_rows
from pyspark.sql import functions as F

from review_insights.llm import articles, line_quality, mixing, repeated_lines


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), ODD_SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], ODD_SCHEMA)


def plain_marginals(emitted, follow):
    """Chances of "good" from all labelings."""
    total, good = 0.0, [0.0] * len(emitted)
    for code in range(2 ** len(emitted)):
        labels = [code >> i & 1 for i in range(len(emitted))]
        weight = math.exp(sum(e for e, y in zip(emitted, labels) if y) + sum(follow[a][b] for a, b in zip(labels, labels[1:])))
        total += weight
        good = [g + weight * y for g, y in zip(good, labels)]
    return [g / total for g in good]


def test_marginals_equal_a_sum_over_all_labelings():
    rng = random.Random(3)
    for count in range(1, 9):
        emitted = [rng.uniform(-3, 3) for _ in range(count)]
        follow = [[rng.uniform(-2, 2) for _ in range(2)] for _ in range(2)]
        assert line_quality._marginals(emitted, follow) == pytest.approx(plain_marginals(emitted, follow))


def test_training_lines_come_from_the_whole_document():
    lines = [f"{'word ' * (n % 7)}{'7' * (n // 100)} end" for n in range(1000)]
    every, taken = line_quality.features(lines), line_quality.training_features(lines)
    assert len(taken) == line_quality.TRAINING_LINES
    known = {row.tobytes(): n // 100 for n, row in enumerate(every)}
    assert {known[row.tobytes()] for row in taken} == set(range(10))
    assert (line_quality.training_features(lines[:200]) == every[:200])[:-1].all()


def test_quality_of_held_out_documents(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.xxhash64("doc_id") % 3 == 0
    model = line_quality.fit_on_documents(docs, labels.where(~held_out))
    rows = line_quality.with_quality(docs.join(labels.where(held_out), "doc_id"), model).select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.97 * len(good) * len(bad)
    assert sum(g >= 0.3 for g in good) > 0.98 * len(good)


def test_quality_stands_odd_rows(spark, odd, none):
    labels = spark.createDataFrame([(5, 1), (5, 0), (None, 1), (9, None), (9, 0), (10, 1), (99, 1)], "doc_id long, quality int")
    model = line_quality.fit_on_documents(odd, labels)
    rows = line_quality.with_quality(odd, model, name="fingerprint").collect()
    assert len(rows) == odd.count() and all(0 <= r.fingerprint <= 1 for r in rows)
    lines = line_quality.with_good_lines(odd, model).collect()
    assert all(len(r.good_lines) == (r.text or "").count("\n") + 1 for r in lines)
    untaught = line_quality.fit_on_documents(odd, labels.limit(0))
    assert untaught.score("any text") == untaught.score(None) == 0.5
    assert line_quality.with_quality(none, model).count() == 0


def test_mixture_has_the_limits_asked_for(spark):
    sizes = {"big": 3000, "mid": 600, "small": 150, None: 60}
    rows = [(i, s, "w " * 9) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for repeats in (1.0, 1.7, 4.0):
        mixed = mixing.mix_sources(docs, most_repeats=repeats)
        found = {r.source: r for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d"), F.first("weight").alias("w")).collect()}
        times = {s: found[s].n / n for s, n in sizes.items()}
        assert all(found[s].d == n for s, n in sizes.items())
        assert times["big"] == 1 and times[None] == pytest.approx(repeats, rel=0.1)
        total = sum(r.n for r in found.values())
        assert all(r.n / total == pytest.approx(r.w, rel=0.1) for r in found.values())
    half = mixing.mix_sources(docs, most_repeats=None, entropy=0.8, budget=20_000)
    weights = [r.weight for r in half.select("source", "weight").distinct().collect()]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.8 * math.log(4), rel=0.001)
    assert half.count() * 10 == pytest.approx(20_000, rel=0.05)
    first = half.where("mix_block < 500").groupBy("source").count().collect()
    total = sum(r["count"] for r in first)
    assert max(r["count"] / total for r in first) == pytest.approx(max(weights), rel=0.15)


def test_mixture_keeps_odd_rows(odd, none):
    mixed = mixing.mix_sources(odd.withColumn("copy", F.lit("mine")))
    assert mixed.where("copy = 0").count() == odd.count()
    assert mixing.mix_sources(none).count() == 0


def repeated_before(docs, words):
    """For each document, the lines in runs of at least ``words`` words that occur before."""
    seen, found = set(), {}
    for doc_id, text in docs:
        lines = text.split("\n")
        found[doc_id] = set()
        for i in range(len(lines)):
            for j in range(i, len(lines)):
                run = "\n".join(lines[i : j + 1])
                if len(run.split()) >= words:
                    if run in seen:
                        found[doc_id].update(range(i, j + 1))
                    seen.add(run)
    return found


def test_repeated_runs_go_and_other_lines_stay(spark):
    rng = random.Random(8)
    pool = [" ".join(f"{chr(97 + n % 26)}{rng.randrange(10**6)}" for n in range(rng.choice([3, 8, 15, 30, 60]))) for _ in range(60)]
    docs = []
    for i in range(80):
        own = [" ".join(f"own{i}x{k}" for k in range(rng.randint(1, 20))) + f" {j}" for j in range(4)]
        start = rng.randrange(50)
        docs.append((i, "\n".join([*own[:2], *pool[start : start + rng.randint(0, 8)], *own[2:]])))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    kept = {r.doc_id: r.text.split("\n") for r in repeated_lines.remove_repeated_runs(frame).collect()}
    must, may = repeated_before(docs, 50), repeated_before(docs, repeated_lines.STRETCH_WORDS)
    assert sum(map(len, must.values())) > 50
    for doc_id, text in docs:
        lines = text.split("\n")
        assert not {lines[i] for i in must[doc_id]} & set(kept[doc_id])
        assert all(line in kept[doc_id] for i, line in enumerate(lines) if i not in may[doc_id])


def test_repeated_passages_inside_other_lines_go(spark):
    rng = random.Random(6)
    pool = [f"p{n}" for n in range(400)]
    docs = []
    for i in range(60):
        start, size = rng.randrange(300), rng.choice([20, 49, 50, 51, 61, 90])
        words = [*(f"a{i}x{k}" for k in range(rng.randint(0, 30))), *pool[start : start + size], *(f"b{i}x{k}" for k in range(rng.randint(0, 30)))]
        docs.append((i, "".join(w + rng.choice([" "] * 30 + ["\u3000", "\n"]) for w in words)))
    docs += [(60, "again and " * 100), (61, "short text")]
    seen, wanted = set(), {}
    for i, text in docs:
        words = text.split()
        runs = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        cut = {k + n for k, run in enumerate(runs) if run in seen for n in range(50)}
        seen.update(runs)
        wanted[i] = [w for k, w in enumerate(words) if k not in cut]
    wanted[60] = ["again", "and"] * 25
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.text.split() for r in repeated_lines.remove_repeated_runs(frame).collect()}
    assert sum(len(t.split()) for _, t in docs) - sum(map(len, wanted.values())) > 1000
    for i, words in wanted.items():
        # Single words at the edge of a line may stay with it.
        extra = len(found[i]) - len(words)
        assert 0 <= extra <= 2 * repeated_lines.EDGE_WORDS and [w for w in found[i] if w in set(words)] == words


def test_repeats_among_few_words_equal_a_plain_comparison(spark):
    rng, size = random.Random(3), 8
    pool = [[rng.choice("abc") for _ in range(40)] for _ in range(6)]
    docs = []
    for i in range(150):
        words = [w for _ in range(rng.randint(0, 4)) for w in rng.choice(pool)[rng.randrange(20) : rng.randrange(20, 41)]]
        docs.append((i, " ".join(words + ["d", "e"] * rng.choice([0, 0, 9]))))
    seen, wanted = {}, {}
    for i, text in docs:
        words, cuts = text.split(), []
        for k in range(len(words) - size + 1):
            doc, place = seen.setdefault(tuple(words[k : k + size]), (i, k))
            start = max(k, place + size) if doc == i else k
            if (doc, place) != (i, k) and start < k + size:
                cuts.append([start, k + size])
        wanted[i] = repeated_lines.without_words(text, cuts)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: r.text for r in repeated_lines.remove_repeated_runs(frame, repeat_words=size).collect()} == wanted


def test_words_are_cut_from_their_lines():
    text = "a b c\nd e f\n\ng h i"
    assert repeated_lines.without_words(text, [[3, 6]]) == "a b c\ng h i"
    assert repeated_lines.without_words("a b c d e f g", [[1, 3], [2, 5]]) == "a f g"
    assert repeated_lines.without_words("a b c d\ne f g h", [[1, 7]]) == "a\nh"
    assert repeated_lines.without_words(text, [[0, 9]]) == ""


def test_repeated_runs_on_odd_rows(odd, none):
    cut = repeated_lines.remove_repeated_runs(odd)
    assert cut.columns == odd.columns and cut.count() == odd.count()
    assert {r.doc_id for r in cut.where("text is null").collect()} == {0}
    assert repeated_lines.remove_repeated_runs(none).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style><script>var a = "</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use cookies</div>
<div class="page p{n}"><div class="story"><h1>Head {n} &amp; more</h1><p>First   <b>bo</b>ld
 part&nbsp;here<p>I <3 {body}<ul><li>one<li>two</ul><form>Mail</form></div><div class="x">Short</div></div>
<section id="comments"><p>{body} {body} reader</p></section><aside>Side</aside><footer>&copy; F</footer></body></html>"""


def test_article_text_by_consensus(spark):
    body = "words of the story, " * 20
    rows = [(n, "https://Host.example/a/%d" % n, PAGE.format(n=n, body=body)) for n in range(5)]
    rows += [(5, "https://host.example/x", "<p>bare &lt;text&gt;"), (6, None, None), (7, "", ""), (8, "no address", "plain"), (9, "http://deep.example", "<div>" * 50_000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("mine"))
    found = {r.page_id: r for r in articles.extract_articles(pages).collect()}
    story = " ".join(body.split())
    assert [found[n].text for n in range(5)] == [f"Head {n} & more First bold part here I <3 {story} one two" for n in range(5)]
    assert [found[n].text for n in range(5, 10)] == ["bare <text>", "", "", "plain", "deep"]
    assert found[0].host == "mine"
    assert articles.extract_articles(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    "page",
    [
        '<div class="layout has-sidebar"><article>{}</article><div class="sidebar">Side</div></div>',
        '<div class="sidebar-layout"><article>{}</article><div class="sidebar">Side</div></div>',
        '<div class="sidebar-layout"><div>{}</div><aside>Side</aside></div>',
        '<body class="fixed-header"><nav>Menu</nav><div>{}</div></body>',
        '<form id="page"><div>{}</div><div class="footer">Foot</div></form>',
        '<div class="comments-open"><article>{}</article><div id="comments"><article>A reader</article></div></div>',
        '<div>{}</div><div id="comments"><article>A reader</article></div>',
    ],
)
def test_names_of_wrappers_do_not_lose_the_article(page):
    story = "<h1>Title</h1><p>" + "some words " * 30 + '</p><h2 id="social-impact">Social impact</h2><p id="share-of-costs">The end</p>'
    assert articles.article_text(page.format(story)) == "Title " + "some words " * 30 + "Social impact The end"


@pytest.mark.parametrize(
    ("part", "kept"),
    [
        ('<section id="related-work">Part</section>', True),
        ('<section id="search"><p>Part</p></section>', True),
        ('<div id="search-algorithms"><p>Part</p></div>', True),
        ('<ul class="share-prices"><li>Part</li></ul>', True),
        ('<table class="widget-sizes"><tr><td>Part</td></tr></table>', True),
        ('<div class="share-buttons">Part</div>', False),
        ('<div class="newsletter-signup"><p>Part of a long offer to sign up for a letter with ten tips each week</p></div>', False),
        ('<div class="social-icons-large"><a href="/">Part</a></div>', False),
        ('<section class="comments-area"><p>Part</p></section>', False),
        ("<aside>Part</aside>", False),
    ],
)
def test_names_inside_an_article(part, kept):
    story = "<p>" + "some words " * 30 + "</p>"
    assert ("Part" in articles.article_text(f"<body><article>{story}{part}{story}</article></body>")) == kept


def test_closing_block_and_unclosed_comment():
    story = "some words " * 30
    page = f'<body><div class="nav"><a>Home</a></div><div class="c"><p>{story}</p></div><div>The end.</div><footer>Owner.</footer></body>'
    assert articles.article_text(page) == story + "The end."
    assert articles.article_text(f"<article><p>{story}</p><!-- <p>more <b>text</b></p></article>") == story + "more text"


def test_no_part_of_an_article_is_cut(spark):
    long, lead = "many words " * 450, "a short lead of the story"
    pages = [
        f'<body><article><h1>Title</h1><div class="body"><p>{long}</p></div><p>The last paragraph</p></article></body>',
        f'<body><main><h1>Title</h1><article><p>{long}</p></article></main><p>Other</p></body>',
        f'<body><div class="post"><div class="lead"><p>{lead}</p></div><div class="body"><p>{long}</p></div></div><div>Label</div></body>',
        # One very long page that is mostly a table, and one with a small table.
        f'<body><div class="post"><p>Before</p><table><tr><td>{long * 20}</table></div></body>',
        '<body><div class="post"><p>Before</p><table><tr><td>cell</table><p>After</p></div></body>',
    ]
    rows = [(n, "https://host.example/", page) for n, page in enumerate(pages)]
    found = {r.page_id: r.text for r in articles.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {
        0: f"Title {long}The last paragraph",
        1: f"Title {long}".strip(),
        2: f"{lead} {long}".strip(),
        3: f"Before {long * 20}".strip(),
        4: "Before cell After",
    }


def test_pipeline_runs_all_stages(spark, sf_small):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.dtypes == docs.dtypes
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    assert 0 < docs.select("doc_id").distinct().count() < 200
    assert corpus_pipeline.run(spark, sf_small).count() == docs.count()
