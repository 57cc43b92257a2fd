"""Long repeats against a plain comparison of all strings."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from odd_documents import ODD_SCHEMA, odd_rows

from review_insights.llm import long_repeats, queries


def plain_repeats(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for t in texts:
        covered = np.zeros(len(t) + 1, int)
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                covered[i : i + length] = 1
        edges = np.diff(covered, prepend=0)
        found.append(list(zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist())))
    return found


def test_index_finds_the_repeats_of_small_pieces():
    rng = random.Random(1)
    for _ in range(200):
        length, letters = rng.choice([1, 2, 3, 5, 8, 20]), rng.choice([b"a", b"ab", b"abcd", bytes(range(256))])
        pieces = [bytes(rng.choices(letters, k=rng.randrange(length, 60))) for _ in range(rng.randrange(1, 9))]
        pieces.append(pieces[0][1:] + pieces[-1])
        assert long_repeats.repeats_among(pieces, length) == [(i, a, b) for i, runs in enumerate(plain_repeats(pieces, length)) for a, b in runs]


def test_index_keeps_runs_of_the_transform():
    text = b"banana" * 30
    index = long_repeats.build_index(np.array([*(b + 1 for b in text), 0]))
    rotations = sorted(range(len(text) + 1), key=lambda i: text[i:])
    before = [text[i - 1] + 1 if i else 0 for i in rotations]
    assert np.repeat(index.heads, index.sizes).tolist() == before and len(index.heads) < 10
    ends = np.cumsum(index.sizes)
    assert index.last.tolist() == [rotations[e - 1] for e in ends]
    assert index.first.tolist() == [rotations[e - s] for e, s in zip(ends, index.sizes)]


def random_texts() -> list[str]:
    """Made-up texts with copies, near copies, and passages that many share at different places."""
    rng = random.Random(5)
    new = lambda n: "".join(rng.choices("abcdefgh éß好", k=n))
    shared = [new(70), new(45), new(300)]
    texts = [new(rng.randrange(200)) + rng.choice(shared) + new(rng.randrange(50)) for _ in range(150)]
    return [*texts, texts[0], texts[1][:90] + "!" + texts[1][90:], "x" * 500, "ab" * 300, texts[2] * 3]


@pytest.mark.parametrize("indexed", [1 << 20, 3000, 0], ids=["index", "both ways", "string by string"])
def test_equals_a_plain_comparison(spark, monkeypatch, indexed):
    monkeypatch.setattr(long_repeats, "INDEXED_BYTES", indexed)
    texts = random_texts()
    found = long_repeats.with_repeats(spark.createDataFrame(list(enumerate(texts)), "repeats long, text string"), length=40, name="hash")
    rows = {r.repeats: [tuple(s) for s in r.hash] for r in found.collect()}
    assert [rows[i] for i in range(len(texts))] == plain_repeats([t.encode() for t in texts], 40)


def test_long_texts_are_cut_without_losing_a_string(monkeypatch):
    monkeypatch.setattr(long_repeats, "STRETCH", 100)
    texts = random_texts()
    strings = Counter()
    for data, bounds, rows, places in long_repeats._stretches(pa.array(texts), 40):
        found = long_repeats.segments(data, bounds, 40)
        for part, first, last in zip(found["part"], found["first"], found["last"]):
            strings.update((int(rows[part]), int(at + places[part] - bounds[part])) for at in range(first, last + 1))
    assert strings == Counter((i, at) for i, t in enumerate(texts) for at in range(len(t.encode()) - 39))


def test_query_equals_a_plain_comparison(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    texts = [(d.text or "").encode() for d in docs]
    expected = []
    for doc, text, runs in zip(docs, texts, plain_repeats(texts, 200)):
        kept = b"".join(text[a:b] for a, b in zip([0, *(e for _, e in runs)], [*(s for s, _ in runs), len(text)]))
        expected.append((doc.doc_id, len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, queries.documents_without_long_repeats(spark, odd_dir).collect())) == sorted(expected)


def test_odd_rows(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, ODD_SCHEMA)
    found = long_repeats.with_repeats(docs, length=50, name="fingerprint").collect()
    expected = plain_repeats([(r[1] or "").encode() for r in rows], 50)
    key = lambda r: (str(r[0]), str(r[1]))
    assert sorted((*key(r), [tuple(s) for s in r.fingerprint]) for r in found) == sorted((*key(r), e) for r, e in zip(rows, expected))
    assert long_repeats.with_repeats(docs.limit(0)).count() == 0
