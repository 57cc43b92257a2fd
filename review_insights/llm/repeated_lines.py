"""Removal of passages that occurred before, in the same or an earlier document.

A passage is a run of ``repeat_words`` words, wherever in its lines it begins or ends. Its
fingerprint is the smallest hash of the shorter runs inside it (winnowing), so equal passages
have equal fingerprints. A section is a stretch of passages that owe their fingerprint to the same
run, its anchor. Each section meets the earliest one with its fingerprint, and the match is extended
word by word to both sides of the anchor. Passages beyond the match may still equal those of another
section; they are compared by their hashes. Words in a passage with an earlier occurrence are cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from review_insights.llm.frames import join_few, per_row, unused_name
from review_insights.workspace import cut_lineage, ensure_package_on_workers, new_folder

#: Words of the shorter runs; half a passage if that is less.
STRETCH_WORDS = 25
#: Up to so many words at the edge of a cut stay if the rest of their line does: neighbours of copies agree by chance.
EDGE_WORDS = 2
#: Size of the largest table of fingerprints. A fuller one has more sections compared, never fewer.
MOST_BITS = 1 << 28
#: Bytes of text that are hashed at once, so that memory stays small.
BYTES_AT_ONCE = 1 << 20
#: White space beyond ASCII.
WIDE_SPACES = [chr(c) for c in range(128, 0x3001) if chr(c).isspace()]
_BASE = 0x9E3779B97F4A7C15


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(_BASE) + right
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_WIDE_SPACE = np.array([chr(c).isspace() for c in range(0x3002)])
_VALUES = np.where(_SPACE, np.uint64(0), _joined(np.arange(1, 257, dtype=np.uint64), np.uint64(1)))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's words begin, with the end of the last."""
    plain = [t or "" for t in texts]
    plain = [t if t.isascii() or not any(s in t for s in WIDE_SPACES) else " ".join(t.split()) for t in plain]
    encoded = [t.encode() for t in plain]
    data = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(e) + 1 for e in encoded)]))
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    powers, inverse = _powers(max(2 * BYTES_AT_ONCE, 1 << len(data).bit_length()))
    sums = np.add.reduceat(_VALUES[data] * powers[: len(data)], starts)
    return _joined(sums * inverse[starts], np.uint64(2)), bounds


def _runs(values: np.ndarray, size: int, join: Callable) -> np.ndarray:
    """``join`` over each run of ``size`` values, put together from runs of doubled sizes."""
    count = len(values) - size + 1
    found, done, width = None, 0, 1
    while True:
        if size & width:
            part = values[done : done + count]
            found = part if found is None else join(found, part)
            done += width
        if done == size:
            return found
        values = join(values[:-width], values[width:])
        width *= 2


def anchor_words(repeat_words: int) -> int:
    """Words of an anchor, the run that gives a passage its fingerprint."""
    return min(STRETCH_WORDS, (repeat_words + 1) // 2)


def sections(texts: list[str | None], repeat_words: int) -> dict[str, np.ndarray] | None:
    """The sections of some texts; None if all are too short.

    ``passages`` has the hash of each run of words, over all texts. A section has the number
    of its ``text``, its ``first`` and ``last`` passage, its fingerprint ``print`` and a hash of
    the ``whole``. ``begin`` is the first word of each text.
    """
    words, bounds = _words(texts)
    if np.diff(bounds).max(initial=0) < repeat_words:
        return None
    short = anchor_words(repeat_words)
    inside = repeat_words - short + 1
    passages, parts = _runs(words, repeat_words, _joined), _runs(words, short, _joined)
    prints = _runs(parts, inside, np.minimum)
    new = parts[inside - 1 :] == prints
    new[1:] |= prints[1:] != prints[:-1]
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[: len(prints)]
    begins = bounds[:-1][np.diff(bounds) >= repeat_words]
    new[begins] = True
    first = np.flatnonzero(new)
    end = bounds[text[first] + 1] - repeat_words
    last = np.minimum(np.append(first[1:], len(prints)) - 1, end)
    first, last = first[first <= end], last[first <= end]
    # Both passages together hold all words of the section.
    whole = _joined(_joined(passages[first], passages[last]), (last - first).astype(np.uint64))
    return {
        "words": words, "parts": parts, "begin": bounds,
        "text": text[first], "first": first, "last": last, "print": prints[first], "whole": whole,
    }


def _portions(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Texts in lists of about ``BYTES_AT_ONCE``, each with the number of its first."""
    portion: list[str | None] = []
    size = at = 0
    for text in texts:
        portion.append(text.as_py())
        size += len(portion[-1] or "")
        if size >= BYTES_AT_ONCE:
            yield at, portion
            at, size, portion = at + len(portion), 0, []
    if portion:
        yield at, portion


def _has(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    place = prints & np.uint64(64 * len(table) - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def surroundings(found: dict[str, np.ndarray], rows: np.ndarray, repeat_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of these sections, and for each the hashes of the next 1, 2, 3 ... words to its left, then to its right.

    They reach as far as a passage around the anchor can; words beyond the text count as 0.
    """
    short = anchor_words(repeat_words)
    reach = repeat_words - short
    first, text = found["first"][rows], found["text"][rows]
    same = found["parts"][first[:, None] + np.arange(reach, -1, -1)] == found["print"][rows][:, None]
    anchor = first + reach - same.argmax(axis=1)
    begin, end = found["begin"][text], found["begin"][text + 1]
    sides = np.empty((len(rows), 2 * reach), np.uint32)
    for side, start, step in ((0, anchor - 1, -1), (reach, anchor + short, 1)):
        value = np.zeros(len(rows), np.uint64)
        for i in range(reach):
            place = start + step * i
            word = np.where((place >= begin) & (place < end), found["words"][np.clip(place, 0, len(found["words"]) - 1)], np.uint64(0))
            value = _joined(value, word)
            sides[:, side + i] = value >> np.uint64(32)
    return anchor, sides


def _agreeing(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many of the first values of each row are equal."""
    return np.pad(left != right, ((0, 0), (0, 1)), constant_values=True).argmax(axis=1)


def extended(
    first: np.ndarray, last: np.ndarray, anchor: np.ndarray, prints: np.ndarray, sides: np.ndarray, earliest: np.ndarray, repeat_words: int
) -> tuple[np.ndarray, ...]:
    """Matches with the earliest sections, extended both ways, and the passages that they leave over.

    Returns the first and last passage of each match, the latter smaller if there is none, then the section,
    place and hash of each passage left over.
    """
    short = anchor_words(repeat_words)
    reach = repeat_words - short
    start = np.maximum(first, anchor - _agreeing(sides[:, :reach], earliest[:, :reach]))
    stop = np.minimum(last, anchor + _agreeing(sides[:, reach:], earliest[:, reach:]) - reach)
    sizes = last - first + 1
    row = np.repeat(np.arange(len(first)), sizes)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
    over = (place < start[row]) | (place > stop[row])
    row, place = row[over], place[over]
    before = anchor[row] - place
    around = np.zeros((2, len(row)), np.uint64)
    for half, side, words in ((around[0], 0, before), (around[1], reach, reach - before)):
        some = words > 0
        half[some] = sides[row[some], side + words[some] - 1]
    return start, stop, row, place, _joined(prints[row], around[0] << np.uint64(32) | around[1])


def without_words(text: str, spans: list) -> str:
    """``text`` without the words of these spans [start, end); what stays keeps its lines."""
    letters = np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), len(_WIDE_SPACE) - 1)
    space = np.concatenate([[True], _WIDE_SPACE[letters], [True]])
    places = np.flatnonzero(space[1:] != space[:-1]).reshape(-1, 2)

    def starts_line(word: int) -> bool:
        return word in (0, len(places)) or "\n" in text[places[word - 1][1] : places[word][0]]

    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    kept, at = "", 0
    for start, end in merged:
        if not starts_line(start):
            start = next((k for k in range(start + 1, min(start + EDGE_WORDS, end) + 1) if starts_line(k)), start)
        if not starts_line(end):
            end = next((k for k in range(end - 1, max(end - EDGE_WORDS, start) - 1, -1) if starts_line(k)), end)
        if start >= end:
            continue
        kept += text[at : places[start][0]]
        at = places[end][0] if end < len(places) else len(text)
        if at == len(text):
            kept = kept.rstrip()
        elif "\n" in text[places[start][0] : at] and kept.strip() and "\n" not in kept[len(kept.rstrip()) :]:
            kept = kept.rstrip() + "\n"
    return kept + text[at:]


def _tables(repeated: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bits for the fingerprints that occur again, and for those of them whose sections differ."""
    bits = min(MOST_BITS, 1 << max(16, (16 * repeated.count()).bit_length()))
    place = F.col("print").bitwiseAND(F.lit(bits - 1))
    bit = F.expr("shiftleft(1L, cast(print & 63 as int))")
    rows = (
        repeated.groupBy(F.shiftright(place, 6).alias("place"))
        .agg(F.bit_or(bit).alias("again"), F.bit_or(F.when(F.col("differ"), bit).otherwise(F.lit(0))).alias("differing"))
        .toArrow()
    )
    tables = np.zeros((2, bits // 64), np.uint64)
    for table, name in zip(tables, ("again", "differing"), strict=True):
        table[rows["place"].to_numpy()] = rows[name].to_numpy().view(np.uint64)
    return tables[0], tables[1]


def remove_repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repeat_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of their texts.

    Documents are read by ascending id, those without one last; of equal ids, the text
    with the smaller hash comes first, and rows equal in both are treated alike. White space
    doesn't count. Where a text repeats itself without a break, its first ``repeat_words`` words or more
    stay. A document may become empty, but stays. Only texts that may lose something move, to meet the list of what to cut.
    """
    spark = docs.sparkSession
    ensure_package_on_workers(spark)
    key = unused_name(docs, "key")
    keyed = docs.withColumn(
        key, F.struct(F.col(doc_id).isNull().alias("n"), F.col(doc_id).alias("i"), F.xxhash64(text).alias("h"))
    )

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, portion in _portions(batch.column(0)):
                if found := sections(portion, repeat_words):
                    yield pa.record_batch({k: found[k].view(np.int64) for k in ("print", "whole")})

    seen = docs.select(text).mapInArrow(fingerprints, "print long, whole long").groupBy("print")
    seen = seen.agg(F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("differ"))
    sent = spark.sparkContext.broadcast(_tables(cut_lineage(seen.where("n > 1").drop("n"))))

    reach = repeat_words - anchor_words(repeat_words)

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again, differing = sent.value
        for batch in batches:
            for at, portion in _portions(batch.column(1)):
                if found := sections(portion, repeat_words):
                    rows = np.flatnonzero(_has(again, found["print"]))
                    apart = _has(differing, found["print"][rows])
                    anchor, sides = found["first"][rows], np.zeros(0, np.uint32)
                    if apart.any():
                        anchor[apart], sides = surroundings(found, rows[apart], repeat_words)
                    begin = found["begin"][found["text"][rows]]
                    ends = np.append(0, np.cumsum(apart * 8 * reach)).astype(np.int32)
                    places = [(p - begin).astype(np.int32) for p in (found["first"][rows], found["last"][rows], anchor)]
                    yield pa.record_batch(
                        [
                            batch.column(0).take(pa.array(found["text"][rows] + at)),
                            pa.array(found["print"][rows].view(np.int64)),
                            *map(pa.array, places),
                            pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(sides)]),
                        ],
                        ["key", "print", "first", "last", "anchor", "sides"],
                    )

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, last, anchor, from_anchor = (batch[c].to_numpy().astype(np.int64) for c in ("first", "last", "anchor", "e_anchor"))
            prints = batch["print"].to_numpy().view(np.uint64)
            apart = np.flatnonzero(pc.binary_length(batch["sides"]).to_numpy() > 0)
            own, earliest = (np.frombuffer(b"".join(batch[c].take(pa.array(apart)).to_pylist()), np.uint32).reshape(-1, 2 * reach) for c in ("sides", "e_sides"))
            start, stop = first.copy(), last.copy()
            start[apart], stop[apart], row, place, hashes = extended(first[apart], last[apart], anchor[apart], prints[apart], own, earliest, repeat_words)
            matched = np.flatnonzero(start <= stop)
            start, end = start[matched], stop[matched] + repeat_words
            # A copy that overlaps the first occurrence leaves the passage there whole.
            free = np.where(batch["same"].to_numpy(zero_copy_only=False)[matched], np.maximum(start, start + (from_anchor - anchor)[matched] + repeat_words), start)
            yield pa.record_batch(
                [
                    batch["key"].take(pa.array(np.concatenate([matched, apart[row]]))),
                    pa.array(np.concatenate([np.zeros(len(matched), np.int64), hashes.view(np.int64)]), mask=np.arange(len(matched) + len(row)) < len(matched)),
                    pa.array(np.concatenate([free, place]).astype(np.int32)),
                    pa.array(np.concatenate([end, place + repeat_words]).astype(np.int32)),
                ],
                ["key", "hash", "start", "end"],
            )

    read = keyed.select(F.col(key).alias("key"), text)
    kind = read.schema["key"]
    folder = new_folder(spark, "repeated-passages")
    places = [StructField(c, IntegerType()) for c in ("first", "last", "anchor")]
    read.mapInArrow(anchored, StructType([kind, StructField("print", LongType()), *places, StructField("sides", BinaryType())])).write.parquet(f"{folder}/sections")
    found = spark.read.parquet(f"{folder}/sections")
    earliest = found.groupBy("print").agg(F.min(F.struct("key", "first", "anchor", "sides")).alias("e"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = found.join(earliest, "print").where(F.struct("key", "first") != F.struct("e.key", "e.first"))
    met = later.select(*found.columns, (F.col("key") == F.col("e.key")).alias("same"), F.col("e.anchor").alias("e_anchor"), F.col("e.sides").alias("e_sides"))
    spans = [StructField("hash", LongType()), StructField("start", IntegerType()), StructField("end", IntegerType())]
    met.mapInArrow(matches, StructType([kind, *spans])).write.parquet(f"{folder}/matches")
    matched = spark.read.parquet(f"{folder}/matches")
    over = matched.where("hash is not null")
    before = over.groupBy("hash").agg(F.min(F.struct("key", "start")).alias("e"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = over.join(before, "hash").where(F.struct("key", "start") != F.col("e"))
    free = F.when(F.col("key") == F.col("e.key"), F.greatest("start", F.col("e.start") + repeat_words)).otherwise(F.col("start"))
    cuts = matched.where("hash is null").select("key", "start", "end").union(again.select("key", free, "end")).where("start < end")
    cuts = cuts.groupBy("key").agg(F.collect_set(F.array("start", "end")).alias("cuts"))
    fields = {c: unused_name(docs, f"key_{c}") for c in "nih"}
    found = unused_name(docs, "cuts")
    cuts.select(*[F.col(f"key.{c}").alias(f) for c, f in fields.items()], F.col("cuts").alias(found)).write.parquet(f"{folder}/cuts")
    cut = per_row(lambda: lambda t, spans: without_words(t, spans) if spans else t, "string")
    keyed = keyed.select(*docs.columns, *[F.col(f"{key}.{c}").alias(f) for c, f in fields.items()])
    return join_few(keyed, spark.read.parquet(f"{folder}/cuts"), list(fields.values()), {text: cut(text, found)}).select(*docs.columns)
