"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from review_insights.llm import collocations, queries

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_phrases(rows, least=30, longest=4, best=2000):
    counts, sizes, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in often.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + (i > 0)):
                    inside[p[i:j]] = max(inside[p[i:j]], a)
        ranked = []
        for p, a in often.items():
            if p not in inside or 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:best], 1):
            found.append((lang, rank, p.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


def test_query_equals_a_plain_count(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, queries.collocations_by_language(spark, odd_dir).collect())) == plain_phrases(rows)


@pytest.mark.parametrize("longest", [2, 3, 5])
def test_small_limits_change_nothing(spark, monkeypatch, longest):
    """Full tables of bits, common prefixes in slices, and odd texts."""
    monkeypatch.setattr(collocations, "MOST_BITS", 64)
    rng = random.Random(7)
    words = ["The", "the", "a", "é", "New", "York", "of", "x\x00y", " ", "ÀB", "to", "it's", *(f"w{i}" for i in range(90))]
    chances = [30, 20, 20, 9, 9, 9, 9, 5, 5, 5, 5, 5, *[1] * 90]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\r\n"]
    rows = [(rng.choice(["en", "en", "en", None, ""]), "".join(w + rng.choice(gaps) for w in rng.choices(words, chances, k=200))) for _ in range(120)]
    rows += [("en", None), ("en", ""), (None, " . "), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as phrase", "2 as rank")
    found = collocations.mine_phrases(docs, at_least=4, longest=longest, best=300)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 4, longest, 300)


def test_without_any_phrase(spark):
    docs = spark.createDataFrame([("en", None), (None, "only few words")], "lang string, text string")
    assert collocations.mine_phrases(docs).count() == collocations.mine_phrases(docs.limit(0)).count() == 0


def test_single_prefix(spark):
    """All stripes that a task gets at once may share their prefix."""
    rows = [("en", "much too loud. " * 40)] * 3
    found = collocations.mine_phrases(spark.createDataFrame(rows, "lang string, text string"))
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows)


def test_only_phrases_of_frequent_parts_move(spark, monkeypatch):
    """Four words that hold a rare phrase of three are not sent to be counted."""
    moved, merged = [], collocations._merged
    monkeypatch.setattr(collocations, "_merged", lambda stripes, least: moved.append(stripes.count()) or merged(stripes, least))
    rows = [("en", "too loud. loud for. for me. " * 5), ("en", "too loud for me"), ("en", "me")]
    found = collocations.mine_phrases(spark.createDataFrame(rows, "lang string, text string"), at_least=4, longest=5)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 4, 5)
    assert moved[1] == 2 and not any(moved[2:])
