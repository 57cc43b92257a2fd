"""Document quality from a conditional random field over lines.

A linear-chain model with two states labels each line good or bad, from measures of the
line and of its neighbours and from the label of the line before. A document's score
is the mean chance of "good" over its lines, each weighted by its length.

The model is fitted on a bounded sample of labelled documents, whose lines take the label
of their document. Good and bad lines weigh the same in total.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.llm.frames import per_row
from review_insights.workspace import ensure_package_on_workers

#: Labelled documents that a model is fitted on, at most, and the lines taken from each.
TRAINING_DOCUMENTS = 4000
TRAINING_LINES = 200
#: Lines that are taken together from a longer document.
STRETCH_LINES = 20
STEPS = 150

_UPPER = bytes(range(65, 91))
_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
_DIGITS = bytes(range(48, 58))
_SPACES = b" \t\n\r\x0b\x0c"
MEASURES = 13


def measures(line: str) -> list[float]:
    """A constant, then shares and counts between 0 and about 1 that tell prose from junk."""
    data, words = line.encode(), line.split()
    if not words:
        return [1.0] + [0.0] * (MEASURES - 2) + [1.0]
    count, size = len(words), len(data)
    letters = size - len(data.translate(None, _LETTERS))
    upper = size - len(data.translate(None, _UPPER))
    digits = size - len(data.translate(None, _DIGITS))
    solid = len(data.translate(None, _SPACES))
    kinds = Counter(words)
    return [
        1.0,
        math.log1p(count) / 5,
        upper / max(letters, 1),
        min(1.0, 5 * (solid - letters - digits) / solid),
        digits / solid,
        len(kinds) / count,
        max(kinds.values()) / count if count > 4 else 0.0,
        sum(1 for w in kinds if not (w[-1].isalnum() or w[-1] in ".,;:?!\"')")) / len(kinds),
        sum(n for w, n in kinds.items() if not any(map(str.isalnum, w))) / count,
        min(2.0, letters / count / 8),
        float(words[-1][-1] in ".?!"),
        sum(map(eq, words, words[1:])) / count,
        0.0,
    ]


def features(lines: list[str]) -> np.ndarray:
    """A row for each line: its measures, those of the lines before and after, and squares of its own."""
    own = np.array([measures(line) for line in lines])
    edge = np.zeros((1, MEASURES))
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), own[:, 1:] ** 2])


def training_features(lines: list[str]) -> np.ndarray:
    """Features of up to TRAINING_LINES lines; of longer texts, a stretch from each of as many equal parts, placed by hash."""
    count, parts = len(lines), TRAINING_LINES // STRETCH_LINES
    if count <= TRAINING_LINES:
        return features(lines)
    found = []
    for part in range(parts):
        low, high = part * count // parts, (part + 1) * count // parts
        start = low + zlib.crc32(f"{part} {lines[low]}".encode()) % (high - low - STRETCH_LINES + 1)
        # The lines around a stretch are read too, as features of their neighbours.
        before = min(start, 1)
        found.append(features(lines[start - before : start + STRETCH_LINES + 1])[before : before + STRETCH_LINES])
    return np.vstack(found)


class LineModel(NamedTuple):
    """Weights of a line's features for "good", and log weights of following labels (from, to)."""

    weights: np.ndarray
    follow: np.ndarray

    def good_chances(self, lines: list[str]) -> np.ndarray:
        """For each line, the chance of "good", given all lines."""
        return _marginals((features(lines) @ self.weights).tolist(), self.follow.tolist())

    def score(self, text: str | None) -> float:
        """Quality of a document, 0 to 1. An empty or missing text counts as one empty line."""
        lines = (text or "").split("\n")
        sizes = np.array([len(line) + 1 for line in lines])
        return float(self.good_chances(lines) @ sizes / sizes.sum())


def _log_add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def _marginals(emitted: list[float], follow: list[list[float]]) -> np.ndarray:
    """Forward-backward in log odds: what the lines before and after say for "good"."""
    (bad_bad, bad_good), (good_bad, good_good) = follow
    count = len(emitted)
    before, after = [0.0] * count, [0.0] * count
    for i in range(1, count):
        odds = before[i - 1] + emitted[i - 1]
        before[i] = _log_add(bad_good, good_good + odds) - _log_add(bad_bad, good_bad + odds)
        odds = after[-i] + emitted[-i]
        after[-i - 1] = _log_add(good_bad, good_good + odds) - _log_add(bad_bad, bad_good + odds)
    odds = np.array(before) + np.array(after) + np.array(emitted)
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _expected(scores: np.ndarray, follow: np.ndarray, filled: np.ndarray):
    """Chances of "good" and expected label pairs for sequences side by side (sequence, line)."""
    count = scores.shape[1]
    emit = np.stack([np.zeros_like(scores), scores], axis=2)
    ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
    ahead[:, 0] = emit[:, 0]
    for i in range(1, count):
        ahead[:, i] = np.logaddexp.reduce(ahead[:, i - 1, :, None] + follow, axis=1) + emit[:, i]
        j = count - 1 - i
        behind[:, j] = np.logaddexp.reduce(follow + (emit[:, j + 1] + behind[:, j + 1])[:, None], axis=2) * filled[:, j + 1, None]
    both = ahead + behind
    total = np.logaddexp(both[..., 0], both[..., 1])
    pairs = ahead[:, :-1, :, None] + follow + (emit[:, 1:] + behind[:, 1:])[:, :, None] - total[:, :-1, None, None]
    return np.exp(both[..., 1] - total), np.exp(np.minimum(pairs, 0)) * filled[:, 1:, None, None]


def fit(documents: list[np.ndarray], good: list[int], penalty: float = 1e-3) -> LineModel:
    """A model from the features of documents' lines and the documents' labels (1: good)."""
    longest = 16
    parts = [(d[i : i + longest], label) for d, label in zip(documents, good, strict=True) for i in range(0, len(d), longest)]
    width = parts[0][0].shape[1] if parts else features([""]).shape[1]
    table = np.zeros((len(parts), longest, width))
    filled = np.zeros((len(parts), longest))
    for i, (rows, _) in enumerate(parts):
        table[i, : len(rows)], filled[i, : len(rows)] = rows, 1
    labels = np.array([label for _, label in parts], float)[:, None] * filled
    weights, follow = np.zeros(width), np.zeros((2, 2))
    speed = [np.zeros(width), np.zeros((2, 2))]
    scale = [np.zeros(width), np.zeros((2, 2))]
    share = labels.sum() / max(1.0, filled.sum())
    weight = np.where(labels > 0, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3)) * filled
    lines = max(1.0, filled.sum())
    for step in range(1, STEPS + 1 if parts else 0):
        chance, pairs = _expected(table @ weights, follow, filled)
        states = np.stack([1 - labels, labels], axis=2)
        seen = states[:, :-1, :, None] * states[:, 1:, None, :] * filled[:, 1:, None, None]
        slopes = [
            np.einsum("sl,slf->f", (labels - chance) * weight, table) / lines - penalty * weights,
            ((seen - pairs) * weight[:, 1:, None, None]).sum(axis=(0, 1)) / lines - penalty * follow,
        ]
        for k, values in enumerate((weights, follow)):
            speed[k] = 0.9 * speed[k] + 0.1 * slopes[k]
            scale[k] = 0.99 * scale[k] + 0.01 * slopes[k] ** 2
            values += 0.1 * speed[k] / (1 - 0.9**step) / (np.sqrt(scale[k] / (1 - 0.99**step)) + 1e-8)
    return LineModel(weights, follow)


def fit_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    most: int = TRAINING_DOCUMENTS,
) -> LineModel:
    """A model from ``labels`` (``doc_id`` and a label of 0 or 1).

    Takes the ``most`` labelled documents whose ids have the smallest hashes, and of each up
    to TRAINING_LINES lines from all over it, so that what reaches the driver is bounded. An id with
    several labels has the smallest; missing labels and ids don't count. Without any labels all texts score 0.5.
    """
    ensure_package_on_workers(docs.sparkSession)
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(doc_id).agg(F.min(label).alias("good"))
    chosen = known.join(docs.select(doc_id), doc_id, "left_semi").orderBy(F.xxhash64(doc_id), doc_id).limit(most)
    sample = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id)

    def measured(value: str | None) -> bytes:
        return training_features((value or "").split("\n")).astype(np.float32).tobytes()

    width = features([""]).shape[1]
    rows = sample.select("good", F.xxhash64(doc_id).alias("order"), per_row(lambda: measured, "binary")(text).alias("lines")).collect()
    rows.sort(key=lambda r: (r.order, r.lines))
    tables = [np.frombuffer(r.lines, np.float32).reshape(-1, width).astype(float) for r in rows]
    return fit(tables, [r.good for r in rows])


def with_quality(docs: DataFrame, model: LineModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the quality of each text, 0 to 1, in column ``name``."""
    ensure_package_on_workers(docs.sparkSession)
    return docs.withColumn(name, per_row(lambda: model.score, "double")(text))


def with_good_lines(docs: DataFrame, model: LineModel, text: str = "text", name: str = "good_lines") -> DataFrame:
    """``docs`` with, for each line of the text, whether it is good, in column ``name``."""
    ensure_package_on_workers(docs.sparkSession)

    def label(value: str | None) -> list[bool]:
        return (model.good_chances((value or "").split("\n")) > 0.5).tolist()

    return docs.withColumn(name, per_row(lambda: label, "array<boolean>")(text))
