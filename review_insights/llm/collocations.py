"""Phrases whose words occur together more often than apart, for each language or other group.

Counts are kept as stripes: a prefix of one or more words with a counter of the words that follow it,
the end of a piece of text being one of them. Stripes of the same prefix are merged entry by entry.
A merged stripe holds the counts of all phrases that begin with its prefix, the count of a prefix of one word
(their total; a longer prefix is counted in a shorter one's stripe) and the most frequent extension, which
tells prefixes that only occur as a part of a longer phrase.

Phrases are counted by length, as a phrase is no more frequent than the shorter ones in it. Those that hold
one that is too rare are ruled out by a table of bits of limited size, before they leave their task. A table
that fills up lets more through, so counts stay exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from review_insights.llm.frames import bit_table, marked
from review_insights.workspace import ensure_package_on_workers, new_folder

#: Bytes of text that a task counts at once.
BYTES_AT_ONCE = 1 << 25
#: Size of the largest table of frequent phrases.
MOST_BITS = 1 << 28
#: Stripes of words that make up a thousandth of their language are merged in so many slices.
SLICES = 64
#: What ends a piece, as bytes; a phrase never reaches across.
ENDS = b".,;:!?\n\x0b\x0c\r"

_END, _GAP = 10, 32
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[list(ENDS)] = _END
_PLAIN[ord("\t")] = _GAP

Words = tuple[pa.StringArray, np.ndarray, np.ndarray]


def split_words(text: bytes) -> Words:
    """Distinct words of a text, the number of each word in their list, and the pieces that the words are in."""
    data = _PLAIN[np.frombuffer(b"".join((b"\n", text, b"\n")), np.uint8)]
    ends = data == _END
    apart = ends | (data == _GAP)
    starts = np.flatnonzero(apart[:-1] & ~apart[1:]) + 1
    lengths = np.flatnonzero(~apart[:-1] & apart[1:]) + 1 - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~apart])])
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64), np.cumsum(ends, dtype=np.int32)[starts]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of texts (group, text), some texts of one group at a time."""
    texts: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for group, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            texts.setdefault(group, []).append(text.as_buffer().to_pybytes())
            size += len(texts[group][-1])
            if size >= BYTES_AT_ONCE:
                yield from ((g, split_words(b"\n".join(t))) for g, t in texts.items())
                texts, size = {}, 0
    yield from ((g, split_words(b"\n".join(t))) for g, t in texts.items())


def _hashes(group: str, words: pa.StringArray) -> np.ndarray:
    seed = zlib.crc32(group.encode())
    return np.array([xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()], np.uint64)


def _paired(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ second
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def _table(phrases: DataFrame) -> np.ndarray:
    """A table of bits for phrases (group, phrase) that all have the same number of words."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.table(batch)
            for group in rows["group"].unique().to_pylist():
                own = rows.filter(pc.equal(rows["group"], group))["phrase"]
                found = _hashes(group, pc.list_flatten(pc.split_pattern(own, " "))).reshape(len(own), -1)
                yield pa.record_batch({"hash": reduce(_paired, found.T).view(np.int64)})

    return bit_table(phrases.mapInArrow(hashes, "hash long"), MOST_BITS)


_STRIPE = "group string, prefix string, slice int, next string, counts array<long>"


def _stripes(group: str, prefixes: pa.Array, keys: np.ndarray, follows: np.ndarray, words: pa.Array, sliced: np.ndarray) -> pa.RecordBatch:
    """Stripes from one entry for each occurrence: the number of its prefix, and that of the word behind (-1: none).

    ``sliced`` tells which prefixes are cut into slices. The following words travel as one text, with spaces between.
    """
    entries, counts = np.unique(keys * (len(words) + 1) + follows + 1, return_counts=True)
    keys, follows = np.divmod(entries, len(words) + 1)
    slices = np.where(sliced[keys], follows * 0, 0)
    if sliced.any():
        hot = sliced[keys]
        names = words.take(pa.array(np.maximum(follows[hot] - 1, 0))).to_pylist()
        slices[hot] = np.where(follows[hot] > 0, [zlib.crc32(n.encode()) % SLICES for n in names], 0)
        order = np.lexsort((slices, keys))
        keys, follows, counts, slices = (values[order] for values in (keys, follows, counts, slices))
    new = np.flatnonzero(np.diff(keys * SLICES + slices, prepend=-1))
    offsets = pa.array(np.append(new, len(keys)), pa.int32())
    following = pa.concat_arrays([pa.array([""], words.type), words]).take(pa.array(follows))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([group] * len(new), pa.string()),
            prefixes.take(pa.array(keys[new])),
            pa.array(slices[new], pa.int32()),
            pc.binary_join(pa.ListArray.from_arrays(offsets, following), " "),
            pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64())),
        ],
        ["group", "prefix", "slice", "next", "counts"],
    )


def _merged(stripes: DataFrame, at_least: int) -> DataFrame:
    """Stripes merged by prefix and slice: entries below ``at_least`` count in ``total`` only."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = ["group", "prefix", "slice"], None
        for batch in batches:
            if not batch.num_rows:
                continue
            split = pc.split_pattern(batch["next"], " ")
            flat = pa.table(batch.select(keys)).take(pc.list_parent_indices(split))
            flat = flat.append_column("word", pc.list_flatten(split)).append_column("n", pc.list_flatten(batch["counts"]))
            flat = flat if held is None else pa.concat_tables([held, flat])
            flat = flat.group_by([*keys, "word"], use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "word", "n"])
            last = pa.table(batch.slice(batch.num_rows - 1))
            open_ = pc.and_(*[pc.equal(flat[k], last[k][0]) for k in keys[:2]])
            open_ = pc.and_(open_, pc.equal(flat["slice"], last["slice"][0]))
            held = flat.filter(open_)
            yield from complete(flat.filter(pc.invert(open_)))
        if held is not None:
            yield from complete(held)

    def complete(flat: pa.Table) -> Iterator[pa.RecordBatch]:
        """One row for each key; its total comes first, as the count of an empty word."""
        keys = ["group", "prefix", "slice"]
        totals = flat.group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"])
        totals = totals.append_column("word", pa.array([""] * len(totals), pa.string())).select(flat.column_names)
        kept = flat.filter(pc.and_(pc.greater_equal(flat["n"], at_least), pc.not_equal(flat["word"], "")))
        lists = pa.concat_tables([totals, kept]).group_by(keys, use_threads=False).aggregate([("word", "list"), ("n", "list")])
        yield from lists.select(["group", "prefix", "word_list", "n_list"]).rename_columns(["group", "prefix", "next", "counts"]).to_batches()

    dealt = stripes.repartition("group", "prefix", "slice").sortWithinPartitions("group", "prefix", "slice")
    merged = dealt.mapInArrow(merge, "group string, prefix string, next array<string>, counts array<long>")
    behind = [F.slice(c, 2, F.size(c)).alias(c) for c in ("next", "counts")]
    return merged.select("group", "prefix", F.get("counts", F.lit(0)).alias("total"), *behind)


def _begins(frequent: np.ndarray, hashes: np.ndarray, ids: np.ndarray, pieces: np.ndarray, size: int) -> np.ndarray:
    """Where phrases of ``size`` words begin that may be in the table of ``frequent`` ones."""
    if size == 1:
        return np.flatnonzero(marked(frequent, hashes)[ids])
    words, n = hashes[ids], max(0, len(ids) - size + 1)
    phrases = reduce(_paired, (words[k : k + n] for k in range(size)))
    return np.flatnonzero((pieces[:n] == pieces[len(ids) - n :]) & marked(frequent, phrases))


def _next_counts(texts: DataFrame, frequent: np.ndarray, common: dict[str, set[str]], size: int) -> DataFrame:
    """Stripes of all prefixes of ``size`` words, given the table of ``frequent`` phrases of that size.

    A word behind a prefix counts if it ends a frequent phrase of that size too. What else follows is
    counted together behind a single word, and not at all behind longer prefixes.
    """
    sent = texts.sparkSession.sparkContext.broadcast((frequent, common))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, common = sent.value
        for group, (names, ids, pieces) in _portions(batches):
            at = _begins(frequent, _hashes(group, names), ids, pieces, size)
            # Whether a frequent phrase begins at the next word of the piece as well.
            on = (np.diff(at, append=-1) == 1) & (pieces[at] == pieces[np.minimum(at + 1, len(ids) - 1)])
            if not (len(at) if size == 1 else on.any()):
                continue
            sliced = hot = pc.is_in(names, pa.array(sorted(common.get(group, ())), names.type)).to_numpy(zero_copy_only=False)
            if size == 1:
                yield _stripes(group, names, ids[at], np.where(on, ids[np.minimum(at + 1, len(ids) - 1)], -1), names, hot)
                continue
            at = at[on]
            prefixes, keys = names, ids[at]
            for k in range(1, size):
                known_as, keys = np.unique(keys * len(names) + ids[at + k], return_inverse=True)
                before, last = np.divmod(known_as, len(names))
                prefixes = pc.binary_join_element_wise(prefixes.take(pa.array(before)), names.take(pa.array(last)), " ")
                sliced = sliced[before] & hot[last]
            yield _stripes(group, prefixes, keys, ids[at + size], names, sliced)

    return texts.mapInArrow(count, _STRIPE)


def count_phrases(docs: DataFrame, text: str = "text", group: str = "lang", at_least: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """Merged stripes of all phrases up to ``longest`` words, and the number of words of each group.

    The first table has ``group``, ``prefix``, and the words in ``next`` that follow it ``at_least`` times, with
    their ``counts``. ``total`` is the count of a prefix of one word; longer ones have none. A very common
    prefix may have several rows whose totals add up. The second has ``group`` and ``n``. A missing group is ``und``; a missing text has no words.
    """
    spark = docs.sparkSession
    ensure_package_on_workers(spark)
    folder = new_folder(spark, "phrases")
    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.coalesce(text, F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, (words, ids, _) in _portions(batches):
            column = pa.concat_arrays([words, pa.nulls(1, pa.string())])
            counts = np.append(np.bincount(ids, minlength=len(words)), len(ids))
            yield pa.record_batch({"group": pa.array([name] * len(column)), "first": column, "n": pa.array(counts, pa.int64())})

    counted = texts.mapInArrow(count, "group string, first string, n long").groupBy("group", "first").agg(F.sum("n").alias("n"))
    counted.where(F.col("first").isNull() | (F.col("n") >= at_least)).write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")
    sizes = counted.where(F.col("first").isNull()).select("group", "n")
    words = counted.where(F.col("first").isNotNull())
    often = words.join(sizes.withColumnRenamed("n", "all"), "group").where(F.col("n") * 1000 >= F.col("all"))
    common: dict[str, set[str]] = {}
    for row in often.select("group", "first").toLocalIterator():
        common.setdefault(row["group"], set()).add(row["first"])
    frequent = words.select("group", F.col("first").alias("phrase"))
    for size in range(1, longest):
        merged = _merged(_next_counts(texts, _table(frequent), common, size), at_least)
        # Only the totals of single words are needed where nothing follows often enough.
        kept = merged if size == 1 else merged.where(F.size("next") > 0).withColumn("total", F.lit(None).cast("long"))
        kept.write.parquet(f"{folder}/stripes/size={size}")
        found = spark.read.parquet(f"{folder}/stripes/size={size}")
        frequent = found.select("group", "prefix", F.explode("next").alias("next")).select("group", F.concat_ws(" ", "prefix", "next").alias("phrase"))
        stripes = found if size == 1 else stripes.unionByName(found)
    return stripes, sizes


def _cut(words: Column, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def mine_phrases(
    docs: DataFrame, text: str = "text", group: str = "lang", at_least: int = 30, longest: int = 4, part_of: int = 80, best: int = 2000
) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words of each group whose words belong together.

    A phrase that occurs ``a`` times, at least ``at_least``, is cut in two wherever it can be; its parts occur
    ``l`` and ``r`` times. The lowest of the scores ``2000000 * a / (l + r)``, rounded down, counts,
    and among equal ones the first cut. A phrase goes if ``part_of`` percent of its occurrences
    or more lie in one longer phrase. Returns the group, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (words of the group) and ``score``; ties are ranked by ``a``, then by the phrase's bytes.

    A missing group is ``und``, a missing text has no words, and repeated rows count as often as they occur.
    """
    stripes, sizes = count_phrases(docs, text, group, at_least, longest)
    spark = docs.sparkSession
    folder = new_folder(spark, "phrase-scores")
    entries = stripes.select("group", "prefix", F.explode(F.arrays_zip("next", "counts")).alias("e"))
    entries.select("group", F.concat_ws(" ", "prefix", "e.next").alias("phrase"), F.col("e.counts").alias("a")).write.parquet(folder)
    found = spark.read.parquet(folder)
    totals = stripes.where(F.col("total").isNotNull()).groupBy("group", F.col("prefix").alias("part")).agg(F.sum("total").alias("f"))
    totals = totals.unionByName(found.select("group", F.col("phrase").alias("part"), F.col("a").alias("f")))

    words = F.split("phrase", " ")
    cuts = range(1, longest)
    parts = [F.struct(F.lit(2 * k + side).alias("at"), (_cut(words, k + 1, longest) if side else _cut(words, 1, k)).alias("part")) for k in cuts for side in (0, 1)]
    cut = found.select("group", "phrase", "a", F.explode(F.filter(F.array(*parts), lambda p: p["at"] < 2 * F.size(words))).alias("p"))
    counted = cut.select("group", "phrase", "a", "p.*").join(totals, ["group", "part"]).groupBy("group", "phrase").agg(
        F.max("a").alias("a"), *[F.max(F.when(F.col("at") == at, F.col("f"))).alias(f"f{at}") for at in range(2, 2 * longest)]
    )
    exact = T.DecimalType(30, 0)
    scores = [
        F.when(
            F.col(f"f{2 * k}").isNotNull(),
            F.struct(
                F.expr(f"(cast(a as decimal(30, 0)) * 2000000) div (cast(f{2 * k} as decimal(30, 0)) + f{2 * k + 1})").alias("score"),
                F.lit(k).alias("k"),
                F.col(f"f{2 * k}").alias("l"),
                F.col(f"f{2 * k + 1}").alias("r"),
            ),
        )
        for k in cuts
    ]
    scored = counted.select("group", "phrase", "a", F.array_min(F.array(*scores)).alias("cut"))

    longer = found.where(F.size(words) > 2)
    inside = longer.select("group", "a", F.explode(F.array(_cut(words, 1, F.size(words) - 1), _cut(words, 2, longest))).alias("phrase"))
    most = inside.groupBy("group", "phrase").agg(F.max("a").alias("most"))
    apart = F.col("most").isNull() | (F.col("most").cast(exact) * 100 < F.col("a").cast(exact) * part_of)
    kept = scored.join(most, ["group", "phrase"], "left").where(apart).select("group", "phrase", "a", "cut.*")
    rank = F.expr("row_number() over (partition by `group` order by score desc, a desc, phrase)")
    ranked = kept.withColumn("rank", rank).where(F.col("rank") <= best)
    return ranked.join(sizes, "group").select(
        F.col("group").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")
    )
