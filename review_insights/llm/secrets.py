"""Credentials in texts, found through an index of trigrams.

Each rule's regular expression gives a Boolean query over trigrams that every
match must contain. A task turns a batch of texts into postings (for each trigram
that some rule asks for, the texts that hold it), answers the queries by
intersecting and uniting them, and runs an expression only over its candidates.
Rules without a mandatory trigram read every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from re import _constants as kinds
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from review_insights.workspace import ensure_package_on_workers


class Rule(NamedTuple):
    """``group`` of a match must have ``shortest`` characters at least, else the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


#: Assigned passwords and keys, cloud access keys, long hexadecimal strings; then tokens with a fixed
#: beginning, as their issuers document them, and private keys.
RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}|glpat-[A-Za-z0-9_-]{20,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

#: Alternatives that an expression's exact texts may have before they are reduced to trigrams.
MOST_TEXTS = 64

#: A query is a set of alternatives, each a set of trigrams that occur together; None stands for "any text".
Query = frozenset[frozenset[str]] | None


def _trigrams(texts: set[str]) -> Query:
    """What a text holds if it contains one of ``texts``."""
    if any(len(t) < 3 for t in texts):
        return None
    return frozenset(frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts)


def _both(one: Query, other: Query) -> Query:
    if one is None or other is None:
        return other if one is None else one
    if len(one) * len(other) > MOST_TEXTS:
        return min(one, other, key=len)
    return frozenset(a | b for a in one for b in other)


def _needed(tree: list) -> tuple[set[str] | None, Query]:
    """For a parsed expression: all texts that it matches, if few, and what any match holds."""
    exact: set[str] | None = {""}
    run: set[str] = {""}
    query: Query = None
    for kind, value in tree:
        texts: set[str] | None = None
        inner: Query = None
        if kind is kinds.LITERAL:
            texts = {chr(value).lower()}
        elif kind is kinds.SUBPATTERN:
            texts, inner = _needed(value[3])
        elif kind is kinds.BRANCH:
            parts = [_needed(branch) for branch in value[1]]
            if all(t is not None for t, _ in parts):
                texts = set().union(*(t for t, _ in parts))
            elif all(q is not None for _, q in parts):
                inner = frozenset().union(*(q for _, q in parts))
        elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT):
            low, high, body = value
            texts, inner = _needed(body)
            if (low, high) == (0, 1) and texts is not None:
                texts = texts | {""}
            elif (low, high) != (1, 1):
                texts, inner = None, inner if low else None
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            texts = {chr(c).lower() for _, c in value}
        if texts is not None and len(run) * len(texts) <= MOST_TEXTS:
            run = {a + b for a, b in product(run, texts)}
        else:
            query, run = _both(_both(query, _trigrams(run)), inner if texts is None else _trigrams(texts)), {""}
            exact = None
    return (run if exact is not None else None), _both(query, _trigrams(run))


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that every match of ``pattern`` contains; None if there are none."""
    return _needed(list(_parser.parse(pattern)))[1]


class TrigramIndex:
    """Postings of chosen ASCII trigrams over a batch of texts, without regard to case."""

    def __init__(self, trigrams: set[str]) -> None:
        self.names = sorted(t for t in trigrams if t.isascii())
        codes = [(ord(a) << 14 | ord(b) << 7 | ord(c)) for a, b, c in self.names]
        self.number = np.zeros(1 << 21, np.int16)
        self.number[codes] = np.arange(1, len(codes) + 1)
        self.fold = np.arange(256, dtype=np.uint8)
        self.fold[65:91] += 32
        self.fold[128:] = 0

    def postings(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """For each trigram, which of the texts hold it."""
        found = np.zeros((len(self.names) + 1, len(texts)), bool)
        data = texts.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
        raw = np.frombuffer(data.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):  # stretches of about 4 MB keep the arrays small
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + (1 << 22), "right")) - 1)
            low, high = int(ends[first]), int(ends[last])
            if high - low >= 3:
                code = self.fold[raw[low:high]].astype(np.int32)
                number = self.number[code[:-2] << 14 | code[1:-1] << 7 | code[2:]]
                at = np.flatnonzero(number)
                inside = np.searchsorted(ends[first : last + 1], at + low, "right") + first - 1
                fits = at + low + 3 <= ends[inside + 1]
                found[number[at[fits]], inside[fits]] = True
            first = last
        return dict(zip(self.names, found[1:], strict=True))


def _candidates(query: Query, postings: dict[str, np.ndarray], count: int) -> np.ndarray:
    if query is None:
        return np.ones(count, bool)
    held = np.zeros(count, bool)
    for together in query:
        held |= np.logical_and.reduce([postings[t] for t in together])
    return held


SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, name: str = "secrets") -> DataFrame:
    """``docs`` with the credentials of each text in column ``name``.

    Each has its ``kind``, ``start`` and ``end`` (characters, end exclusive); they are
    sorted by start, then in the order of ``rules``. Matches of one rule don't
    overlap. A missing text has none. A column of that name is replaced.
    """
    ensure_package_on_workers(docs.sparkSession)

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # An expression with characters beyond ASCII in its trigrams reads every text.
        queries = [trigram_query(r.pattern) for r in rules]
        queries = [q if q and all(t.isascii() for part in q for t in part) else None for q in queries]
        index = TrigramIndex({t for q in queries if q for part in q for t in part})
        compiled = [re.compile(r.pattern) for r in rules]
        for texts in batches:
            postings = index.postings(texts)
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
            for order, (rule, query, pattern) in enumerate(zip(rules, queries, compiled, strict=True)):
                for i in np.flatnonzero(_candidates(query, postings, len(texts))):
                    for match in pattern.finditer(texts[int(i)].as_py() or ""):
                        if match.end(rule.group) - match.start(rule.group) >= rule.shortest:
                            found[i].append((match.start(), order, match.end()))
            yield pa.array(
                [[{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in sorted(spans)] for spans in found],
                pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])),
            )

    scan.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(name, F.arrow_udf(scan, SPANS).asNondeterministic()(text))


def masked(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with ``mask`` in place of each credential; overlapping ones share one mask."""
    from review_insights.llm.frames import per_row, unused_name

    spans = unused_name(docs, "secrets")

    def replace(value: str | None, found: list[dict]) -> str | None:
        parts, at = [], 0
        for span in found:
            if span["start"] >= at:
                parts += [value[at : span["start"]], mask]
            at = max(at, span["end"])
        return "".join([*parts, value[at:]]) if found else value

    return (
        find_secrets(docs, text, rules, spans)
        .withColumn(text, per_row(lambda: replace, "string")(text, spans))
        .select(*docs.columns)
    )
