"""Likeness of texts by the phrases a Lempel-Ziv compressor would learn from them.

A text is cut into phrases: each is the shortest piece that has not been a phrase
yet. Texts that compress well together share many phrases. The 128 smallest hashes
of a text's phrases are its fingerprint, from which the overlap of two phrase sets
(Jaccard) can be estimated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_insights.llm.frames import per_row
from review_insights.workspace import ensure_package_on_workers

SIGNATURE_SIZE = 128
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def parse(text: str, known: set[str], ends: list[int], limit: int) -> None:
    """Go on cutting ``text`` behind the last of ``ends``, up to the last phrase that ends by ``limit``.

    New phrases go into ``known``. Every beginning of a phrase is a phrase, so the
    search may start at three characters, about the usual length, and go either way.
    """
    start = ends[-1] if ends else 0
    while start < limit - 3:
        phrase = text[start : start + 3]
        if phrase in known:
            end = start + 4
            phrase = text[start:end]
            while phrase in known:
                end += 1
                if end > limit:
                    return
                phrase = text[start:end]
        else:
            phrase, end = text[start : start + 2], start + 2
            if phrase in known:
                phrase, end = text[start : start + 3], start + 3
            elif text[start] not in known:
                phrase, end = text[start], start + 1
        known.add(phrase)
        ends.append(end)
        start = end
    while start < limit:
        end = start + 1
        while text[start:end] in known:
            end += 1
            if end > limit:
                return
        known.add(text[start:end])
        ends.append(end)
        start = end


@cache
def _powers(factor: int, bits: int) -> np.ndarray:
    """The first 2 ** bits powers of ``factor``, modulo 2 ** 64."""
    powers = np.full(1 << bits, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def signature(text: str, ends: list[int]) -> bytes:
    """The smallest distinct 32-bit hashes of the phrases that end at ``ends``, in order, 4 bytes each.

    A phrase's hash comes from sums over the whole text, each character weighted
    by its place; dividing by the weight of the phrase's start makes it the same at any place.
    """
    if not ends:
        return b""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)[: ends[-1]] + np.uint64(1)
    bits = len(codes).bit_length()
    codes *= _powers(_MULTIPLIER, bits)[: len(codes)]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes, out=sums[1:])
    bounds = np.array([0, *ends])
    hashes = np.diff(sums[bounds]) * _powers(_INVERSE, bits)[bounds[:-1]]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(factor)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    # The smallest few first, so that only they are sorted; repeats may call for more.
    most = 2 * SIGNATURE_SIZE
    some = np.unique(np.partition(short, most)[:most]) if len(short) > most else np.unique(short)
    if len(some) < SIGNATURE_SIZE < len(short):
        some = np.unique(short)
    return some[:SIGNATURE_SIZE].astype(">u4").tobytes()


def fingerprint(text: str | None) -> bytes:
    """The fingerprint of a text; empty for an empty or missing one."""
    ends: list[int] = []
    parse(text or "", set(), ends, len(text or ""))
    return signature(text or "", ends)


def fingerprint_pair(one: str, other: str, shared: int) -> tuple[bytes, bytes]:
    """The fingerprints of two texts whose first ``shared`` characters are equal and cut only once."""
    known: set[str] = set()
    ends: list[int] = []
    parse(one, known, ends, shared)
    found = []
    for text, seen, stops in ((one, set(known), ends[:]), (other, known, ends)):
        parse(text, seen, stops, len(text))
        found.append(signature(text, stops))
    return found[0], found[1]


def likeness(one: bytes, other: bytes) -> float:
    """Estimated share of common phrases, 0 to 1; two empty texts are alike."""
    if not one or not other:
        return float(one == other)
    a, b = np.frombuffer(one, ">u4"), np.frombuffer(other, ">u4")
    smallest = np.union1d(a, b)[:SIGNATURE_SIZE]
    return float(np.isin(np.intersect1d(a, b), smallest).sum() / len(smallest))


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text as a binary value in column ``name``."""
    ensure_package_on_workers(docs.sparkSession)
    return docs.withColumn(name, per_row(lambda: fingerprint, "binary")(text))


def likeness_of(one: Column | str, other: Column | str) -> Column:
    """The likeness of two columns of fingerprints."""
    return per_row(lambda: likeness, "double")(one, other)


def in_order_with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``stretch``, ``guest``, ``doc_id``, ``text``: in each partition, each followed by the next document.

    Ids are cut into stretches at quantiles, four for each shuffle partition. A
    stretch ends with a copy of the next one's first document, marked as guest; behind
    the last document comes the first. So texts move once, and no task needs more
    than its stretches. Missing ids come first; equal ids are ordered by a hash of
    their texts. A missing text becomes an empty one.
    """
    spark = docs.sparkSession
    ensure_package_on_workers(spark)
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    keys = docs.select(key.alias("key"))
    cuts = keys.select(F.percentile_approx("key", [i / count for i in range(1, count)], 10 * count)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))

    def stretch_of(value: int) -> int:
        return int(np.searchsorted(bounds, value, "right"))

    stretches = keys.select("key", per_row(lambda: stretch_of, "int")("key").alias("stretch"))
    firsts = sorted((r.stretch, r.key) for r in stretches.groupBy("stretch").agg(F.min("key").alias("key")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    def seats(value: int) -> list[dict]:
        own = {"stretch": stretch_of(value), "guest": False}
        return [own, {"stretch": before[value], "guest": True}] if value in before else [own]

    seated = docs.select(
        F.explode(per_row(lambda: seats, "array<struct<stretch:int, guest:boolean>>")(key)).alias("seat"),
        F.col(doc_id).alias("doc_id"),
        F.coalesce(text, F.lit("")).alias("text"),
    ).select("seat.*", "doc_id", "text")
    return seated.repartition("stretch").sortWithinPartitions(
        "stretch", "guest", F.col("doc_id").asc_nulls_first(), F.xxhash64("text")
    )


def edited(text: str, following: str) -> tuple[str, int]:
    """``text`` with its second half replaced by the beginning of ``following``, and how much is unchanged."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half], len(text) - half


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How well fingerprints follow a large edit, for every document.

    The edit replaces a text's second half by the beginning of the next document.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256`` (of the edited text),
    ``fingerprint`` and ``edited_fingerprint`` in hexadecimal, ``near_edited`` and
    ``near_next``: the likeness of the text to its edited form and to the next document.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = waiting = None  # the row before, and the result before it, which needs that row's fingerprint
        for batch in batches:
            done = []
            for stretch, guest, key, value in zip(*batch.columns, strict=True):
                stretch, guest, key, value = stretch.as_py(), guest.as_py(), key.as_py(), value.as_py()
                if last and last[0] == stretch:
                    changed, same = edited(last[2], value)
                    own, other = fingerprint_pair(last[2], changed, same)
                    if waiting:
                        done.append((*waiting, likeness(waiting[3], own)))
                    digest = sha256(changed.encode()).hexdigest()
                    waiting = (last[1], len(last[2]), digest, own, other, likeness(own, other))
                last = (stretch, key, value)
                if guest:  # of several with the same id, only the first follows
                    if waiting:
                        done.append((*waiting, likeness(waiting[3], fingerprint(value))))
                    last = waiting = None
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), schema.types, strict=True)], schema=schema)

    names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
    schema = pa.schema([("doc_id", pa.int64()), *zip(names, kinds, strict=True)])
    found = in_order_with_next(docs.withColumn(doc_id, F.col(doc_id).cast("long")), doc_id, text).mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
        "near_edited double, near_next double",
    )
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})
