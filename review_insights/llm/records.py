"""Token ids of documents in binary record files, with an index for reads in any order.

A record is framed as: length of its data (8 bytes), checksum of the length (4), data,
checksum of the data (4), all little-endian. Checksums are CRC-32, rotated by 15 bits
plus a constant, so that data which holds checksums of its own stays well spread.
The data are one byte for the width of an id (2 or 4 bytes), the length of the
document's key (4 bytes, -1: none), the key as UTF-8 text, and the ids.

Every task writes files of its own under new names. Only files that the index names
belong to the data set: what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_insights.llm.frames import running_totals
from review_insights.workspace import ensure_package_on_workers

#: Words whose ids a Python worker remembers, about 200 MB.
REMEMBERED_WORDS = 1_000_000


class _Words(dict):
    """Ids of words as bytes, encoded when first asked for.

    ``letters`` maps the letters that a word may consist of to what the model reads for them.
    """

    def __init__(self, encode: Callable[[str], bytes], encode_piece: Callable[[str], bytes], letters: dict[int, str]) -> None:
        super().__init__()
        self.encode, self.encode_piece, self.letters = encode, encode_piece, letters
        self.plain = frozenset(map(chr, letters))
        self.before_ends = self.plain | frozenset("0123456789")
        self.any_case = bool(letters) and all(letters.get(c) == letters.get(c + 32) for c in range(65, 91))

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (".", ",") and word[-2:-1] in self.before_ends:
            ids = self[word[:-1]] + self[word[-1]]
        elif word and self.plain.issuperset(word):
            lower = word.lower() if self.any_case and word.isascii() else word
            ids = self.encode_piece(word.translate(self.letters)) if lower == word else self[lower]
        else:
            ids = self.encode(word)
        self[word] = ids
        return ids


def _whole_letters(tokenizer) -> dict[int, str]:
    """European letters, runs of which the tokenizer hands to its model in one piece, with what the model reads for each."""
    if not tokenizer.normalizer or not tokenizer.pre_tokenizer or any(
        t.content.isalpha() for t in tokenizer.get_added_tokens_decoder().values()
    ):
        return {}

    def pieces(text: str) -> list[str]:
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    found = {c: pieces(chr(c)) for c in range(0x250) if chr(c).isalpha() and len(tokenizer.normalizer.normalize_str(chr(c))) == 1}
    letters = {c: read[0] for c, read in found.items() if len(read) == 1}
    run = "".join(map(chr, letters))
    both = (run, run[::-1])
    return letters if all(pieces(r) == [r.translate(letters)] for r in both) else {}


@cache
def text_encoder(tokenizer_file: str) -> tuple[Callable[[str], bytes], int]:
    """A function from a text to the bytes of its ids, and the bytes of one id.

    If the tokenizer drops spaces and encodes the words between them separately, and
    also a full stop or comma behind a word, repeated words are encoded once and remembered from
    task to task. Words of European letters then go straight to the tokenizer's model, if it would get
    them in one piece anyway.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4

    def encode(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, f"<u{width}").tobytes()

    pairs = [(a, gap, b) for a, b in ("ab", "1.", ".1", ("", "a")) for gap in " \n"]
    pairs += [(a, "", b) for a in ("ab", "é", "12") for b in ".,"]
    if any(encode(a + gap + b) != encode(a) + encode(b) for a, gap, b in pairs):
        return encode, width
    model = tokenizer.model

    def encode_piece(piece: str) -> bytes:
        return b"".join([token.id.to_bytes(width, "little") for token in model.tokenize(piece)])

    known = _Words(encode, encode_piece, _whole_letters(tokenizer))

    def encode_words(text: str) -> bytes:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        return b"".join(map(known.__getitem__, text.replace("\n", " ").split(" ")))

    return encode_words, width


def checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", checksum(length)), data, struct.pack("<I", checksum(data))))


def read_frame(stream) -> bytes | None:
    """The data of the next record, or None at the end of the file."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or checksum(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise ValueError("damaged record length")
    length = struct.unpack("<Q", head[:8])[0]
    data, tail = stream.read(length), stream.read(4)
    if len(data) < length or len(tail) < 4 or checksum(data) != struct.unpack("<I", tail)[0]:
        raise ValueError("damaged record")
    return data


def _unpack(data: bytes) -> tuple[str | None, np.ndarray]:
    width, size = struct.unpack("<Bi", data[:5])
    key = data[5 : 5 + max(size, 0)].decode() if size >= 0 else None
    return key, np.frombuffer(data, f"<u{width}", offset=5 + max(size, 0))


def write_records(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text, write its ids and ``end_id`` to files in ``folder``, and return the index.

    ``folder`` is a new folder that the driver and all executors reach. Documents
    lie in ascending order of their ids, those without one first; repeated rows
    are written as often as they occur, and missing texts as ``end_id`` alone. The
    index is saved in ``folder/index``: for each document its id, ``part`` (number of
    the file in order), ``file``, ``offset`` and ``length`` of the record in bytes,
    ``before`` (ids in front of it in its file) and ``n_tokens``.
    """
    ensure_package_on_workers(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, width = text_encoder(tokenizer_file)
        end = end_id.to_bytes(width, "little")
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        offset = before = 0
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path)
        with system.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                rows = []
                for key, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    ids = encode(value.as_py() or "") + end
                    label = b"" if key is None else key.encode()
                    record = frame(struct.pack("<Bi", width, -1 if key is None else len(label)) + label + ids)
                    out.write(record)
                    rows.append((part, name, offset, len(record), before, len(ids) // width))
                    offset += len(record)
                    before += len(ids) // width
                if rows:
                    yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows, strict=True))], names)

    names = ["doc_id", "part", "file", "offset", "length", "before", "n_tokens"]
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).orderBy(F.col("doc_id").asc_nulls_first())
    rows.select(F.col("doc_id").cast("string"), "text").mapInArrow(
        write, "doc_id string, part long, file string, offset long, length long, before long, n_tokens long"
    ).write.parquet(f"{folder}/index")
    return _index(spark, folder).withColumn("doc_id", F.col("doc_id").cast(docs.schema[doc_id].dataType))


def _index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of ``folder``, each file read by one task and every checksum tested.

    Returns ``doc_id`` as text, ``part``, ``start`` (ids of all records before it),
    ``n_tokens`` and ``ids``: little-endian unsigned 32-bit numbers in one binary value.
    """
    ensure_package_on_workers(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                with system.open_input_stream(f"{path}/{file['file']}", buffer_size=1 << 20) as stream:
                    rows, size, before = [], 0, file["first"]
                    while (data := read_frame(stream)) is not None:
                        key, ids = _unpack(data)
                        rows.append((key, file["part"], before, len(ids), ids.astype("<u4").tobytes()))
                        before, size = before + len(ids), size + len(data)
                        if size > 1 << 24:
                            yield _rows(rows)
                            rows, size = [], 0
                    if rows:
                        yield _rows(rows)

    index = _index(spark, folder)
    files = index.select("part", "file").distinct()
    starts = running_totals(index, "part", F.sum("n_tokens"), "first")
    count = max(1, files.count())
    dealt = files.join(F.broadcast(starts), "part").repartition(count, "part")
    return dealt.mapInArrow(read, "doc_id string, part long, start long, n_tokens long, ids binary")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "part", "start", "n_tokens", "ids"]
    )


def read_one(folder: str, file: str, offset: int) -> tuple[str | None, np.ndarray]:
    """Key and ids of a single record, at a place that the index names."""
    system, path = fs.FileSystem.from_uri(folder)
    with system.open_input_file(f"{path}/{file}") as stream:
        stream.seek(offset)
        return _unpack(read_frame(stream))
