"""Near-duplicate documents by SimHash.

Each document gets 64 bits, each the majority vote of its shingles' hashes.
Documents whose bits differ in at most ``radius`` places are linked, and linked
documents form groups.

Fingerprints are compared only inside buckets: if 64 bits are cut into
``radius + 1`` pieces, two fingerprints within the radius agree on one piece at
least. A bucket that is still too large is cut again in the same way along the bits that
its members needn't share, so every bucket fits a task and no link is missed.
Inside a bucket, fingerprints lie as bit planes: word *p* of a block holds bit *p*
of 64 fingerprints, and one pass over the planes counts 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.llm.components import smallest_reachable
from review_insights.llm.frames import per_row, unused_name
from review_insights.workspace import cut_lineage, ensure_package_on_workers

#: Distinct fingerprints that one bucket may hold before it is cut again.
BUCKET_LIMIT = 4096
#: (row, block) pairs whose distances are counted together.
PAIRS_AT_ONCE = 1 << 16
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    votes, total = np.zeros(64, np.int64), max(1, len(words) - shingle_words + 1)
    hashed = xxhash.xxh64_intdigest
    for first in range(0, total, 1 << 16):
        hashes = np.array(
            [
                hashed(b" ".join(words[i : i + shingle_words]), 42)
                for i in range(first, min(total, first + (1 << 16)))
            ],
            np.uint64,
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * votes > total, bitorder="little")
    return int(majority.view(np.int64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3, name: str = "fingerprint"):
    """``docs`` with the SimHash of ``text`` as a long in column ``name``."""
    ensure_package_on_workers(docs.sparkSession)
    simhash = per_row(lambda: lambda value: fingerprint(value, shingle_words), "long")
    return docs.withColumn(name, simhash(text))


def _bit_planes(values: np.ndarray, slots: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """planes[p, b]: bit p of the up to 64 fingerprints of block b, one in each slot."""
    return np.stack(
        [np.bitwise_or.reduceat((values >> np.uint64(p) & np.uint64(1)) << slots, blocks) for p in range(64)]
    )


def _within(planes, filled, values, rows, blocks, radius: int) -> np.ndarray:
    """For each pair of a row and a block, the slots whose distance is ``radius`` or less.

    Counters are bit-sliced: counter *k* holds bit *k* of 64 distances. They start
    so that a distance above the radius overflows; two planes at a time go in
    through a carry-save adder. Pairs whose slots all overflowed are left out of
    further planes.
    """
    width = radius.bit_length()
    offset = (1 << width) - 1 - radius
    found = np.zeros(len(rows), np.uint64)
    left = np.arange(len(rows))
    counters = [np.full(len(rows), ALL_BITS if offset >> k & 1 else 0, np.uint64) for k in range(max(width, 1))]
    if not width:
        counters[0][:] = ALL_BITS
    over = np.zeros(len(rows), np.uint64)
    query, block = values[rows], blocks
    for p in range(0, 64, 2):
        a, b = (planes[q][block] ^ (np.uint64(0) - (query >> np.uint64(q) & np.uint64(1))) for q in (p, p + 1))
        either = a ^ b
        carry = (a & b) | (counters[0] & either)
        counters[0] ^= either
        for k in range(1, len(counters)):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if p % 8 == 6:
            alive = np.flatnonzero(~over & filled[block])
            if len(alive) < 0.7 * len(left):
                left, query, block, over = left[alive], query[alive], block[alive], over[alive]
                counters = [c[alive] for c in counters]
    found[left] = ~over & filled[block]
    return found


def linked_in_buckets(sizes: np.ndarray, values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join what is within ``radius`` in the same bucket.

    ``values`` holds the buckets' distinct fingerprints one after the other,
    ``sizes`` how many each has. Returns pairs of positions: for each group of
    linked members, one of them with every other.
    """
    starts = np.cumsum(sizes) - sizes
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - starts[bucket]
    slots = (place % 64).astype(np.uint64)
    block_starts = np.flatnonzero(place % 64 == 0)
    block_of = np.cumsum(place % 64 == 0) - 1
    blocks_in = -(-sizes // 64)
    first_block = np.cumsum(blocks_in) - blocks_in
    planes = _bit_planes(values, slots, block_starts)
    filled = np.bitwise_or.reduceat(np.uint64(1) << slots, block_starts)

    per = blocks_in[bucket]
    ends = np.cumsum(per)
    near: dict[int, list[tuple[int, int]]] = {}
    low = 0
    while low < len(values):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + PAIRS_AT_ONCE, "right")))
        rows = np.repeat(np.arange(low, high), per[low:high])
        nth = np.arange(len(rows)) - np.repeat(ends[low:high] - per[low:high] - (ends[low - 1] if low else 0), per[low:high])
        blocks = first_block[bucket[rows]] + nth
        hits = _within(planes, filled, values, rows, blocks, radius)
        own = block_of[rows] == blocks
        hits[own] &= ~(np.uint64(1) << slots[rows[own]])
        for i in np.flatnonzero(hits):
            near.setdefault(int(rows[i]), []).append((int(blocks[i]), int(hits[i])))
        low = high

    links, seen = [], {}
    for root in near:
        if seen.get(int(block_of[root]), 0) >> int(slots[root]) & 1:
            continue
        seen[int(block_of[root])] = seen.get(int(block_of[root]), 0) | 1 << int(slots[root])
        todo = [root]
        while todo:
            for block, members in near.get(todo.pop(), ()):
                new = members & ~seen.get(block, 0)
                seen[block] = seen.get(block, 0) | new
                while new:
                    member = int(block_starts[block]) + (new & -new).bit_length() - 1
                    new &= new - 1
                    links.append((root, member))
                    todo.append(member)
    return links


def _pieces(mask: int, count: int) -> list[int]:
    """The bits outside ``mask`` in ``count`` parts, each together with ``mask``."""
    free = [p for p in range(64) if not mask >> p & 1]
    return [mask | sum(1 << p for p in free[i * len(free) // count : (i + 1) * len(free) // count]) for i in range(count)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(values: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` of each other.

    ``values`` has one long column, ``fingerprint``, without repeats. Chains of
    links join the same fingerprints as all pairs within the radius would, without
    listing the pairs of a large group.
    """
    spark = values.sparkSession
    ensure_package_on_workers(spark)
    masks, level, ready = _pieces(0, radius + 1), None, []
    level = values.select("fingerprint", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    while True:
        level = level.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
        crowded = level.groupBy("mask", "shared").count().where(F.col("count") > BUCKET_LIMIT)
        crowded = cut_lineage(crowded.select("mask", "shared"))
        if crowded.isEmpty():
            ready.append(level)
            break
        ready.append(level.join(crowded, ["mask", "shared"], "left_anti"))
        finer = {m: _pieces(m, radius + 1) for m in masks}
        masks = sorted({m for parts in finer.values() for m in parts})
        steps = spark.createDataFrame(
            [(_signed(m), [_signed(p) for p in parts]) for m, parts in finer.items()], "mask long, parts array<long>"
        )
        level = (
            level.join(crowded, ["mask", "shared"], "left_semi")
            .join(F.broadcast(steps), "mask")
            .select("fingerprint", F.explode("parts").alias("mask"))
        )
    rows = ready[0]
    for more in ready[1:]:
        rows = rows.unionByName(more)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, 3), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            kept = np.concatenate([kept, np.stack(columns, axis=1)])
            last = np.flatnonzero((kept[:, :2] != kept[-1, :2]).any(axis=1))
            whole = last[-1] + 1 if len(last) else 0
            yield _links_of(kept[:whole], radius)
            kept = kept[whole:]
        yield _links_of(kept, radius)

    return (
        rows.select("mask", "shared", "fingerprint")
        .repartition("mask", "shared")
        .sortWithinPartitions("mask", "shared")
        .mapInArrow(link, "a long, b long")
    )


def _links_of(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links of whole buckets; rows hold mask, shared bits and fingerprint, sorted by the first two."""
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    sizes = np.diff(np.append(np.flatnonzero(new), len(rows)))
    paired = np.repeat(sizes > 1, sizes)
    values, sizes = np.ascontiguousarray(rows[paired, 2]), sizes[sizes > 1]
    links = np.array(linked_in_buckets(sizes, values.view(np.uint64), radius) if len(values) else [], np.int64)
    links = links.reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(values[links[:, i]]) for i in range(2)], ["a", "b"])


def group_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included; it is null where no document of the group has an id. Repeated rows
    stay, each with the same group.
    """
    signed = cut_lineage(with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle_words).drop("text"))
    firsts = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = smallest_reachable(near_links(firsts.select("fingerprint"), radius))
    rooted = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select(F.col("doc_id").alias(doc_id), "fingerprint", "component_id")


def keep_one_of_each_group(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """``docs`` without near copies: of each group, the row with the smallest id stays.

    Among rows with that id the text with the smallest hash stays, and of fully
    repeated rows one. Groups are decided on ids and fingerprints alone; texts
    move once, to meet the list of rows that stay.
    """
    mark = unused_name(docs, "text_hash")
    rows = docs.withColumn(mark, F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    keyed = rows.select(F.struct(F.col(doc_id).isNull().alias("n"), F.col(doc_id).alias("i"), F.col(mark).alias("h")).alias("key"), F.col(text).alias("text"))
    grouped = group_near_duplicates(keyed, "key", "text", shingle_words, radius)
    stay = grouped.select("component_id.*").distinct()
    kept = rows.join(stay, rows[doc_id].eqNullSafe(stay["i"]) & (rows[mark] == stay["h"]), "left_semi")
    first = F.expr(f"row_number() over (partition by `{doc_id}`, `{mark}` order by `{mark}`)")
    return kept.withColumn(unused_name(rows, "nth"), first).where(F.col(unused_name(rows, "nth")) == 1).select(*docs.columns)
