"""Bytes covered by long strings that occur more than once, in one text or in several.

Equal strings must meet to be compared. A string's key is the smallest hash of the short anchors inside it,
so equal strings have equal keys; neighbouring strings that owe their key to the same anchor make up
one segment. Keys that occur once are left out. Segments that occur twice are repeats as a whole.
The others are gathered by key and indexed together: the Burrows-Wheeler transform of their text is kept
as runs, with the positions of both ends of each run. The longest match of every position with another
one (its matching statistic) follows from these samples in one pass: at a run end the match is measured, and
from there on it gets shorter by one with each byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_insights.llm.frames import bit_table, join_few, marked, per_row, unused_name
from review_insights.workspace import ensure_package_on_workers, new_folder

#: Bytes of an anchor; half a string if that is less.
ANCHOR = 32
#: Bytes of text that are hashed at once; longer texts are cut into overlapping stretches.
STRETCH = 1 << 18
#: Bytes that are indexed together. Keys with more text than half of it are compared string by string.
INDEXED_BYTES = 1 << 20

_MIXED = np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _run_hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size the hashes of all runs of so many bytes, put together from runs of doubled sizes."""
    values, width = _MIXED[data], 1
    found: dict[int, tuple[np.ndarray, int]] = {}
    while width <= max(sizes):
        for size in sizes:
            if size & width:
                before, done = found.get(size, (None, 0))
                part = values[done : done + len(data) - size + 1]
                found[size] = (part if before is None else _joined(before, part), done + width)
        values = _joined(values[:-width], values[width:])
        width *= 2
    return [found[size][0] for size in sizes]


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[: len(values) - size + width], values[size - width :]) if size > width else values


def _stretches(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as bytes, joined up to ``STRETCH``: the bytes, where parts begin and end, their text, and their place in it."""
    parts, size = [], 0
    for row, text in enumerate(texts):
        data = text.as_buffer() if text.is_valid else b""
        for at in range(0, len(data) - length + 1, STRETCH):
            parts.append((memoryview(data)[at : at + STRETCH + length - 1], row, at))
            size += len(parts[-1][0])
            if size >= STRETCH:
                yield _laid_out(parts)
                parts, size = [], 0
    if parts:
        yield _laid_out(parts)


def _laid_out(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, rows, places = zip(*parts, strict=True)
    bounds = np.cumsum([0, *map(len, data)])
    return np.frombuffer(b"".join(data), np.uint8), bounds, np.array(rows), np.array(places)


def segments(data: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The segments of some parts of text: their ``part``, ``first`` and ``last`` string, ``key``, and hash of the ``whole``."""
    anchor = min(ANCHOR, (length + 1) // 2)
    inside = length - anchor + 1
    anchors, strings = _run_hashes(data, (anchor, length))
    keys = _smallest(anchors, inside)
    # The last of equal anchors counts, so no string occurs twice in a segment.
    new = anchors[inside - 1 :] == keys
    new[1:] |= keys[1:] != keys[:-1]
    new[bounds[:-1]] = True
    first = np.flatnonzero(new)
    part = np.searchsorted(bounds, first, "right") - 1
    end = bounds[part + 1] - length
    last = np.minimum(np.append(first[1:], len(keys)) - 1, end)
    kept = first <= end
    part, first, last = part[kept], first[kept], last[kept]
    # Both strings together hold all bytes of the segment.
    whole = _joined(_joined(strings[first], strings[last]), (last - first).astype(np.uint64))
    return {"part": part, "first": first, "last": last, "key": keys[first], "whole": whole}


@dataclass
class RunIndex:
    """A text's Burrows-Wheeler transform as runs: their bytes and sizes, and the text's positions at their ends."""

    heads: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _packed(symbols: np.ndarray) -> np.ndarray:
    """Seven symbols of nine bits from each position on, as one number."""
    padded = np.append(symbols, np.zeros(7, np.int64))
    packed = np.zeros(len(symbols), np.int64)
    for ahead in range(7):
        packed = packed << 9 | padded[ahead : ahead + len(symbols)]
    return packed


def build_index(symbols: np.ndarray) -> RunIndex:
    """Index of a text of up to two million symbols: bytes plus one, with a zero behind each piece."""
    size = len(symbols)
    order = np.argsort(_packed(symbols), kind="stable")
    packed = _packed(symbols)[order]
    rank = np.empty(size, np.int64)
    rank[order] = np.cumsum(np.diff(packed, prepend=packed[:1]) != 0)
    width = 7
    # Suffixes are sorted by twice as many symbols in each turn, until all differ.
    while rank.max(initial=0) < size - 1:
        behind = np.append(rank[width:] + 1, np.zeros(min(width, size), np.int64))
        values = np.sort(rank << 42 | behind << 21 | np.arange(size))
        order = values & ((1 << 21) - 1)
        rank[order] = np.cumsum(np.diff(values >> 21, prepend=values[:1] >> 21) != 0)
        width *= 2
    before = symbols[order - 1]
    new = np.flatnonzero((np.diff(before, prepend=-1) != 0) | (before == 0))
    return RunIndex(before[new], np.diff(np.append(new, size)), order[new], order[np.append(new[1:], size) - 1])


def matching_statistics(symbols: np.ndarray, index: RunIndex) -> np.ndarray:
    """For each position the length of its longest match with another one, not beyond the end of its piece."""
    packed = _packed(symbols)
    above, below = index.last[:-1], index.first[1:]
    lengths = np.zeros(len(above), np.int64)
    left = np.arange(len(above))
    # Seven symbols at a time as long as they are equal and no piece ends, then one by one.
    ends = np.append(np.flatnonzero(symbols == 0), len(symbols))
    room = ends[np.searchsorted(ends, above)] - above
    for step in (7, 1):
        while len(left):
            a, b = above[left] + lengths[left], below[left] + lengths[left]
            inside = (lengths[left] + step <= room[left]) & (np.maximum(a, b) < len(symbols))
            a, b, left = a[inside], b[inside], left[inside]
            left = left[(packed[a] == packed[b]) if step == 7 else (symbols[a] == symbols[b])]
            lengths[left] += step
        left = np.arange(len(above))
    reach = np.zeros(len(symbols), np.int64)
    np.maximum.at(reach, above, above + lengths)
    np.maximum.at(reach, below, below + lengths)
    return np.maximum(np.maximum.accumulate(reach) - np.arange(len(symbols)), 0)


def repeats_among(pieces: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """Runs of bytes (number of the piece, start, end) covered by strings that start at more than one place."""
    symbols = np.zeros(sum(map(len, pieces)) + len(pieces), np.int64)
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    inner = np.ones(len(symbols), bool)
    inner[ends] = False
    symbols[inner] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64) + 1
    statistics = matching_statistics(symbols, build_index(symbols))
    at = np.arange(len(symbols))
    covered = np.maximum.accumulate(np.where(statistics >= length, at + statistics, 0)) > at
    edges = np.diff(covered.astype(np.int8), prepend=0, append=0)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    piece = np.searchsorted(ends, starts)
    begin = np.append(0, ends + 1)[piece]
    return list(zip(piece.tolist(), (starts - begin).tolist(), (stops - begin).tolist(), strict=True))


_SPAN = "hash long, size long, start long, end long"


def _indexed(contents: DataFrame, length: int) -> DataFrame:
    """Repeats inside the segments that occur once; ``contents`` has all segments of each key."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, group, size = [], [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if group and group[-1]["key"] != row["key"]:
                    if size > INDEXED_BYTES // 2:
                        yield from found(ready + group * (len(group) > 1))
                        ready, size = [], 0
                    elif len(group) > 1:
                        ready += group
                    group = []
                group.append(row)
                size += len(row["piece"])
        yield from found(ready + group * (len(group) > 1))

    def found(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        runs = repeats_among([row["piece"] for row in rows], length) if rows else []
        spans = [(*(rows[i][c] for c in ("hash", "size")), rows[i]["first"] + a, rows[i]["first"] + b) for i, a, b in runs if rows[i]["n"] == 1]
        if spans:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*spans, strict=True)], ["hash", "size", "start", "end"])

    return contents.repartition("key").sortWithinPartitions("key").mapInArrow(search, _SPAN)


def _string_by_string(contents: DataFrame, length: int) -> DataFrame:
    """The same for keys with too many segments for one task: their strings meet by hash."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = _run_hashes(np.frombuffer(row["piece"], np.uint8), (length,))[0].view(np.int64)
                rest = [pa.array(np.full(len(hashes), row[c], np.int64)) for c in ("n", "hash", "size")]
                yield pa.RecordBatch.from_arrays([pa.array(hashes), *rest, pa.array(row["first"] + np.arange(len(hashes)))], ["string", "n", "hash", "size", "start"])

    each = contents.mapInArrow(strings, "string long, n long, hash long, size long, start long")
    again = each.groupBy("string").agg(F.sum("n").alias("all")).where(F.col("all") > 1).select("string")
    return each.where("n = 1").join(again, "string").select("hash", "size", "start", (F.col("start") + length).alias("end"))


def with_repeats(docs: DataFrame, text: str = "text", length: int = 200, name: str = "repeats") -> DataFrame:
    """``docs`` with the runs of bytes of ``text`` that strings of ``length`` bytes or more cover which occur elsewhere.

    ``name`` has them as an array of ``start`` and ``end`` (exclusive), in order and apart from each other; a
    column of that name is replaced. "Elsewhere" is any other place in any row, so all copies are found, the
    first one too, and both of two equal rows. Texts count as UTF-8; a missing text has no runs.
    """
    spark = docs.sparkSession
    ensure_package_on_workers(spark)
    folder = new_folder(spark, "long-repeats")
    hashed, size = F.xxhash64(text), F.octet_length(text).cast("long")
    texts = docs.where(size >= length).select(hashed.alias("hash"), size.alias("size"), F.col(text).alias("text"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, bounds, _, _ in _stretches(batch.column(0), length):
                found = segments(data, bounds, length)
                yield pa.record_batch({k: found[k].view(np.int64) for k in ("key", "whole")})

    seen = texts.select("text").mapInArrow(keys, "key long, whole long").groupBy("key")
    seen = seen.agg(F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("differ"))
    seen.where("n > 1").select("key", "differ").write.parquet(f"{folder}/keys")
    again = spark.read.parquet(f"{folder}/keys")
    sent = spark.sparkContext.broadcast((bit_table(again.select("key")), bit_table(again.where("differ").select("key"))))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, differing = sent.value
        for batch in batches:
            for data, bounds, rows, places in _stretches(batch.column(2), length):
                found = segments(data, bounds, length)
                kept = marked(repeated, found["key"])
                part, first, last, key, whole = (found[k][kept] for k in ("part", "first", "last", "key", "whole"))
                ends = np.where(marked(differing, key), last + length, 0)
                pieces = [data[a:b].tobytes() if b else None for a, b in zip(first.tolist(), ends.tolist(), strict=True)]
                row, moved = pa.array(rows[part]), places[part] - bounds[part]
                columns = [batch.column(0).take(row), batch.column(1).take(row), first + moved, last + moved + length]
                columns = [*columns, key.view(np.int64), whole.view(np.int64), pa.array(pieces, pa.binary())]
                names = ["hash", "size", "first", "end", "key", "whole", "piece"]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    kinds = "hash long, size long, first long, end long, key long, whole long, piece binary"
    texts.mapInArrow(candidates, kinds).write.parquet(f"{folder}/segments")
    found = spark.read.parquet(f"{folder}/segments")
    same = ["key", "whole"]
    twice = found.groupBy(*same).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*same)
    whole = found.drop("piece").join(twice, same).select("hash", "size", F.col("first").alias("start"), "end")
    one = F.first(F.struct("hash", "size", "first", "piece"))
    contents = found.where("piece is not null").groupBy(*same).agg(F.count(F.lit(1)).alias("n"), one.alias("one")).select("key", "n", "one.*")
    contents.write.parquet(f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents")
    crowded = contents.groupBy("key").agg(F.sum(F.octet_length("piece")).alias("bytes")).where(F.col("bytes") > INDEXED_BYTES // 2).select("key")
    spans = whole.unionByName(_indexed(contents.join(crowded, "key", "left_anti"), length))
    spans = spans.unionByName(_string_by_string(contents.join(crowded, "key", "left_semi"), length)).distinct()

    # Spans that touch or overlap become one.
    reached = F.expr("max(end) over (partition by hash, size order by start, end rows between unbounded preceding and 1 preceding)")
    begins = spans.withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
    runs = begins.withColumn("run", F.expr("sum(new) over (partition by hash, size order by start, end rows unbounded preceding)"))
    runs = runs.groupBy("hash", "size", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = runs.groupBy("hash", "size").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
    h, s, r = (unused_name(docs, c) for c in ("hash", "size", "runs"))
    runs.select(F.col("hash").alias(h), F.col("size").alias(s), F.col("runs").alias(r)).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    none = F.array().cast(runs.schema[r].dataType)
    others = [c for c in docs.columns if c.lower() != name.lower()]
    keyed = docs.withColumns({h: hashed, s: size}).select(*others, h, s)
    return join_few(keyed, runs, [h, s]).select(*others, F.coalesce(r, none).alias(name))


def without_bytes(text: Column | str, spans: Column | str) -> Column:
    """What is left of a text's UTF-8 bytes without these spans, as binary: a character may have been cut."""

    def cut(text: str | None, spans: list[dict]) -> bytes:
        data, kept, at = (text or "").encode(), [], 0
        for span in spans:
            kept.append(data[at : span["start"]])
            at = span["end"]
        return b"".join([*kept, data[at:]])

    return per_row(lambda: cut, "binary")(text, spans)
