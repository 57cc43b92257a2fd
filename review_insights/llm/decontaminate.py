"""Removal of benchmark passages from documents.

All benchmark items form one suffix automaton over words. Reading a document's
words through it gives, at every word, the length of the longest run ending there
that some item contains. Runs of at least ``window`` words mark their words as
hit; an item shorter than that counts where it occurs whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.llm.frames import per_row, unused_name
from review_insights.workspace import cut_lineage, ensure_package_on_workers, new_folder

#: Benchmark words in one automaton. A larger benchmark is matched in several passes,
#: so what goes to the executors at once stays below about 500 MB.
WORDS_AT_ONCE = 500_000
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_NOT_WORD = bytes(i for i in range(128) if not chr(i).isalnum())
_FOLD = bytes.maketrans(bytes(range(65, 91)) + _NOT_WORD, bytes(range(97, 123)) + b" " * len(_NOT_WORD))
_UPPER = {i: i + 32 for i in range(65, 91)}


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_FOLD).split()


class PassageAutomaton:
    """A suffix automaton of several word sequences, and which items its states stand for."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int) -> None:
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.longest, self.link = [0], [-1]
        self.owners: dict[int, set[str]] = {}
        self.whole: dict[int, list[tuple[int, str]]] = {}
        ends = []
        for name, words in items:
            if words:
                state = 0
                for word in words:
                    state = self._extend(state, word)
                ends.append((name, words))
        short: dict[int, list[tuple[int, str]]] = {}
        for name, words in ends:
            state, length = 0, 0
            for word in words:
                state, length = self.step[state][word], length + 1
                at = state
                while at > 0 and self.longest[at] >= window and name not in self.owners.setdefault(at, set()):
                    self.owners[at].add(name)
                    at = self.link[at]
            if length < window:
                while self.longest[self.link[state]] >= length:
                    state = self.link[state]
                short.setdefault(state, []).append((length, name))
        if short:  # a state's suffixes are those of the states that its links lead to
            for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
                if found := self.whole.get(self.link[state], []) + short.get(state, []):
                    self.whole[state] = found

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the sequence so far with ``word`` behind it; ``last`` is the one without."""
        known = self.step[last].get(word)
        if known is not None and self.longest[known] == self.longest[last] + 1:
            return known
        if known is None:
            new = self._state({}, self.longest[last] + 1, 0)
            at = last
            while at >= 0 and word not in self.step[at]:
                self.step[at][word] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._exact(at, word)
            return new
        return self._exact(last, word)

    def _exact(self, at: int, word: bytes) -> int:
        """The state after ``word`` whose longest run is one word longer than that of ``at``; split off if need be."""
        after = self.step[at][word]
        if self.longest[after] == self.longest[at] + 1:
            return after
        part = self._state(dict(self.step[after]), self.longest[at] + 1, self.link[after])
        self.link[after] = part
        while at >= 0 and self.step[at].get(word) == after:
            self.step[at][word] = part
            at = self.link[at]
        return part

    def _state(self, step: dict[bytes, int], longest: int, link: int) -> int:
        self.step.append(step)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.step) - 1

    def matches(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Hit stretches of ``words`` as [start, end), in order and apart, and the items that they come from."""
        step, link, longest, whole, window = self.step, self.link, self.longest, self.whole, self.window
        spans: list[list[int]] = []
        items: set[str] = set()
        state = length = 0
        for i, word in enumerate(words, 1):
            after = step[state].get(word)
            while after is None and state:
                state = link[state]
                length = longest[state]
                after = step[state].get(word)
            if after is None:
                length = 0
                continue
            state, length = after, length + 1
            if length >= window:
                _cover(spans, i - length, i)
                at = state
                while longest[link[at]] >= window:
                    at = link[at]
                items |= self.owners[at]
            if state in whole:
                for size, name in whole[state]:
                    if size <= length:
                        _cover(spans, i - size, i)
                        items.add(name)
        return spans, items


def _cover(spans: list[list[int]], start: int, end: int) -> None:
    """Add a stretch that ends last to stretches in order, joining those that it meets."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append([start, end])


def _join(one: list, other: list) -> list[list[int]]:
    joined: list[list[int]] = []
    for start, end in sorted([*map(list, one), *map(list, other)]):
        if joined and joined[-1][1] >= start:
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([start, end])
    return joined


def _automata(benchmark: DataFrame, item_id: str, text: str, window: int) -> Iterator[PassageAutomaton]:
    """Automata over all items with words, each of at most WORDS_AT_ONCE words or one item."""
    part: list[tuple[str, list[bytes]]] = []
    size = 0
    rows = benchmark.select(F.col(item_id).cast("string"), text).where(F.col(text).isNotNull())
    for name, value in rows.toLocalIterator():
        words = words_of(value)
        if part and size + len(words) > WORDS_AT_ONCE:
            yield PassageAutomaton(part, window)
            part, size = [], 0
        part.append((name or "", words))
        size += len(words)
    yield PassageAutomaton(part, window)


FOUND = "struct<n_words:long, spans:array<array<int>>, items:array<string>>"


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    name: str = "passages",
) -> DataFrame:
    """``docs`` with what each text shares with the benchmark, as a struct in column ``name``.

    ``n_words``: its words; ``spans``: hit stretches [start, end) in words;
    ``items``: ids of the items whose windows occur. A missing text or item has no
    words. Items that share an id count as one.
    """
    spark = docs.sparkSession
    ensure_package_on_workers(spark)
    docs = docs.drop(name)
    for nth, automaton in enumerate(_automata(benchmark, item_id, item_text, window)):
        sent = spark.sparkContext.broadcast(automaton)

        def start(sent=sent):
            matches = sent.value.matches

            def find(value: str | None, before: dict | None = None) -> dict:
                words = words_of(value)
                spans, items = matches(words)
                if before:
                    spans, items = _join(spans, before["spans"]), items | set(before["items"])
                return {"n_words": len(words), "spans": spans, "items": sorted(items)}

            return find

        inputs = [text, name] if nth else [text]
        docs = docs.withColumn(name, per_row(start, FOUND)(*inputs))
        if nth:
            docs = cut_lineage(docs)
    return docs


def without_words(text: str, spans: list[list[int]]) -> str:
    """``text`` without these stretches of words, each replaced by a line break."""
    found = list(WORD.finditer(text.translate(_UPPER)))
    parts, at = [], 0
    for start, end in spans:
        parts.append(text[at : found[start].start()].rstrip())
        at = found[end - 1].end()
    parts.append(text[at:].lstrip())
    return "\n".join(p for p in parts if p)


def remove_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    most_covered: float = 0.5,
) -> DataFrame:
    """``docs`` without benchmark passages.

    Stretches of ``window`` or more shared words are cut out of their texts, again
    where a cut brings words together that form a new passage. A document that
    loses more than ``most_covered`` of its words goes as a whole. Other rows, and
    all other columns, stay as they are; missing texts stay missing.
    """
    spark = docs.sparkSession
    ensure_package_on_workers(spark)
    automata = _automata(benchmark, item_id, item_text, window)
    first, second = next(automata), next(automata, None)
    if second is not None:
        return _remove_in_rounds(docs, benchmark, text, item_id, item_text, window, most_covered)
    sent = spark.sparkContext.broadcast(first)

    def start():
        matches = sent.value.matches

        def clean(value: str | None) -> dict:
            words = words_of(value)
            n_words, n_cut = len(words), 0
            spans, _ = matches(words)
            while spans:
                n_cut += sum(end - start for start, end in spans)
                value = without_words(value, spans)
                spans, _ = matches(words_of(value))
            return {"n_words": n_words, "n_cut": n_cut, "text": value}

        return clean

    columns, mark = docs.columns, unused_name(docs, "cleaned")
    docs = docs.withColumn(mark, per_row(start, "struct<n_words:long, n_cut:long, text:string>")(text))
    docs = docs.withColumn(text, F.col(f"{mark}.text"))
    return docs.where(F.col(f"{mark}.n_cut") <= F.col(f"{mark}.n_words") * most_covered).select(columns)


def _remove_in_rounds(
    docs: DataFrame, benchmark: DataFrame, text: str, item_id: str, item_text: str, window: int, most_covered: float
) -> DataFrame:
    """The same for a benchmark that takes several automata.

    In each round all of them read the texts before anything is cut, so it doesn't matter
    how the benchmark was divided. Only texts that were cut are read again.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "without-passages")
    n_words, n_cut, found = (unused_name(docs, c) for c in ("n_words", "n_cut", "found"))
    cut = per_row(lambda: lambda value, spans: without_words(value, spans) if spans else value, "string")
    left = docs.withColumns({n_words: F.lit(None).cast("long"), n_cut: F.lit(0).cast("long")})
    done = []
    while True:
        read = find_passages(left, benchmark, text, item_id, item_text, window, found)
        covered = F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
        read = read.withColumns(
            {
                n_words: F.coalesce(n_words, f"{found}.n_words"),
                n_cut: F.col(n_cut) + covered,
                text: cut(text, f"{found}.spans"),
                found: F.size(f"{found}.spans") > 0,
            }
        )
        read.write.parquet(f"{folder}/{len(done)}")
        read = spark.read.parquet(f"{folder}/{len(done)}")
        done.append(read.where(~F.col(found)))
        left = read.where(F.col(found)).drop(found)
        if left.isEmpty():
            clean = reduce(DataFrame.unionByName, done)
            return clean.where(F.col(n_cut) <= F.col(n_words) * most_covered).select(docs.columns)
