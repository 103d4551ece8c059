"""Token ids of a corpus in ORC files, ordered by document.

Every document's ids end with an end id and lie in one row, or in several consecutive rows if there are many,
so that no batch of rows is ever large. ORC encodes the ids by run lengths and bit widths. Rows are ordered by
doc_id, so row indexes and Bloom filters on it let a reader skip to a document, and several tasks can read one
file, each its stripes.

Defined cases: a null or empty text is its end id alone; rows with a null doc_id come first; rows that repeat
a doc_id are documents of their own, side by side; other columns are not written.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
#: Most ids in one row.
ROW_IDS = 2048
#: How many chunks of text and how many words keep their ids in a task's memory.
CACHED = 500_000
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.row.index.stride": "1000",
}
FILE_SCHEMA = "part int, position long, doc_id long, doc_tokens long, start long, ids array<int>"

#: The vocabulary's split pattern after lower-casing, for the characters of PLAIN.
LETTERS = "a-zß-öø-ſ"
WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^\\s{LETTERS}0-9]+")
#: ASCII and the composed Latin letters; other text goes through the whole tokenizer.
PLAIN = re.compile("[!-~À-ÖØ-öø-įı-ſ]+")


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in the vocabulary: printable bytes for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return dict(zip(printable, printable)) | {byte: 256 + i for i, byte in enumerate(others)}


class _Kept(dict):
    """Ids by text, made on first use; emptied when full."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key):
        if len(self) >= CACHED:
            self.clear()
        self[key] = ids = self.make(key)
        return ids


class Encoder:
    """The tokenizer's ids for whole texts, as little-endian 32-bit integers.

    No token spans white space, so a text's ids are those of its chunks between white space. Each distinct
    chunk, and within it each distinct word, is tokenised once.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = byte_letters()
        self.words, self.chunks = _Kept(self._word), _Kept(self._chunk)

    def _word(self, word: str) -> bytes:
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def _chunk(self, chunk: bytes) -> bytes:
        if chunk.isalpha():  # ASCII letters alone
            return self.words[chunk.decode().lower()]
        text = chunk.decode()
        if PLAIN.fullmatch(text):
            return b"".join(map(self.words.__getitem__, WORD.findall(text.lower())))
        return self._whole(text)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        """Ids of a text in UTF-8."""
        if any(token in text for token in self.special):
            return self._whole(text.decode())
        return b"".join(map(self.chunks.__getitem__, text.split()))


@cache
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def write_token_files(documents: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text of `documents` and write the ids to ORC files in the new folder `path`.

    Texts are dealt out by ranges of doc_id and encoded in the tasks that write the files. `part` numbers
    these ranges in order; `position` counts the ids of the part before the document, `start` those of the
    document before the row.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    end = array("I", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, position = _encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                ids = encoder.encode(text.as_py() or b"") + end
                count = len(ids) // 4
                for start in range(0, count, ROW_IDS):
                    rows.append((position, doc_id, count, start, ids[4 * start : 4 * (start + ROW_IDS)]))
                position, size = position + count, size + count
                if size > 1_000_000:
                    yield _rows(part, rows)
                    rows, size = [], 0
            if rows:
                yield _rows(part, rows)

    # Row numbers spread rows that share a doc_id over several tasks.
    numbered = documents.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("__row"))
    ordered = numbered.repartitionByRange("doc_id", "__row").sortWithinPartitions("doc_id", "__row").drop("__row")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def _rows(part: int, rows: list[tuple]) -> pa.RecordBatch:
    position, doc_id, count, start, ids = zip(*rows, strict=True)
    ends = [0]
    for row in ids:
        ends.append(ends[-1] + len(row) // 4)
    values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
    numbers = [pa.array(column, pa.int64()) for column in (position, doc_id, count, start)]
    names = ["part", "position", "doc_id", "doc_tokens", "start", "ids"]
    return pa.RecordBatch.from_arrays([pa.array([part] * len(rows), pa.int32()), *numbers, lists], names)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files. A filter on doc_id skips the stripes and row groups that lack it."""
    return spark.read.schema(FILE_SCHEMA).orc(path)


def document_ids(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """(doc_id, ids): all ids of some documents, in order."""
    rows = read_token_files(spark, path).where(F.col("doc_id").isin(doc_ids))
    pieces = rows.groupBy("part", "position", "doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("pieces"))
    return pieces.select("doc_id", F.flatten("pieces.ids").alias("ids"))


#: CRC-32's polynomial with its bits reversed.
POLYNOMIAL = 0xEDB88320


def _product(a: int, b: int) -> int:
    """Product of two remainders modulo the polynomial; the highest bit is the constant term."""
    result = 0
    for bit in range(31, -1, -1):
        if a >> bit & 1:
            result ^= b
        b = b >> 1 ^ (POLYNOMIAL if b & 1 else 0)
    return result


def crc32_before(crc: int, following: int) -> int:
    """What a part with checksum `crc` adds to the whole's when `following` bytes come after it.

    A whole's checksum is the exclusive or of what its parts add.
    """
    power, shift = 1 << 23, following  # x to the 8th: one byte
    while shift:
        if shift & 1:
            crc = _product(power, crc)
        power, shift = _product(power, power), shift >> 1
    return crc


def document_checksums(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in token files.

    `start` counts the ids of all documents before it, `ids_crc32` is the checksum of its ids as little-endian
    32-bit integers.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch["ids"], []
            ends, values = ids.offsets.to_pylist(), memoryview(ids.values.to_numpy()).cast("B")
            for i, (count, start) in enumerate(zip(batch["doc_tokens"].to_pylist(), batch["start"].to_pylist(), strict=True)):
                after = count - start - (ends[i + 1] - ends[i])
                found.append(crc32_before(zlib.crc32(values[4 * ends[i] : 4 * ends[i + 1]]), 4 * after))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(found, pa.int64())], [*batch.schema.names[:4], "crc"])

    rows = read_token_files(spark, path).mapInArrow(check, "part int, position long, doc_id long, doc_tokens long, crc long")
    documents = rows.groupBy("part", "position", "doc_id", "doc_tokens").agg(F.bit_xor("crc").alias("ids_crc32"))
    # One row per part, of which there are as many as tasks wrote files.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = read_token_files(spark, path).groupBy("part").agg(F.max(F.col("position") + F.col("doc_tokens")).alias("size"))
    parts = last.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    placed = documents.join(F.broadcast(parts), "part")
    return placed.select("doc_id", (F.col("before") + F.col("position")).alias("start"), F.col("doc_tokens").alias("n_tokens"), "ids_crc32")
