"""Pack tokenised documents into sequences of one length with little padding.

Documents are cut into full sequences and a remainder. All pieces are then packed by first-fit
decreasing: the largest piece first, each into the first sequence with room, which a tournament tree over the
free room of the sequences finds in logarithmic time. Groups of documents, chosen by hash, are packed
independently, so the work spreads over tasks and no task grows with the corpus.

Defined cases: a null or empty text is its end token alone; repeated rows are packed once each; other
columns are not carried along. Every id of every document lies in exactly one piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, GroupedData, functions as F, types as T
from tokenizers import Tokenizer

LENGTH = 1024
END_ID = 0
GROUP_DOCUMENTS = 2048
#: How many documents' pieces leave a task at once.
BLOCK = 500

#: The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


@cache
def _encoders(folder: str) -> tuple[tiktoken.Encoding, Tokenizer]:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return fast, Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """The text's ids and the end id. Both libraries give the same ids, but for the special token's string."""
    fast, full = _encoders(folder)
    if text and SPECIAL in text:
        ids = full.encode(text, add_special_tokens=False).ids
    else:
        ids = fast.encode_ordinary(text or "")
    return np.array([*ids, END_ID], "<u4")


def cut_documents(documents: DataFrame, length: int = LENGTH, folder: str | None = None) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids): pieces of at most `length` ids, as little-endian 32-bit integers."""
    folder = folder or os.environ["TOKENIZER_DIR"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                block, rows = batch.iloc[at : at + BLOCK], []
                for doc_id, text in zip(block["doc_id"], block["text"], strict=True):
                    ids = token_ids(text, folder)
                    for start in range(0, len(ids), length):
                        piece = ids[start : start + length]
                        rows.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return documents.select("doc_id", "text").mapInPandas(cut, schema)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = np.full(2 * leaves, capacity).tolist()  # room[1] is the most room of any bin; leaf i is bin i
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node = 2 * node if room[2 * node] >= size else 2 * node + 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def _packed(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """The pieces of one group with `sequence_id` and `offset` in place of `__group`."""
    bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
    return group.assign(sequence_id=(group["__group"] * 2**32) + bins, offset=offsets).drop(columns="__group")


def _in_groups(pieces: DataFrame, groups: int) -> GroupedData:
    return pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id"), F.lit(groups))).groupBy("__group")


def pack_pieces(pieces: DataFrame, groups: int, length: int = LENGTH) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with the columns doc_id and length."""
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return _in_groups(pieces, groups).applyInPandas(lambda group: _packed(group, length), schema)


def group_count(documents: DataFrame, group_documents: int = GROUP_DOCUMENTS) -> int:
    return documents.count() // group_documents + 1


SEQUENCES = "sequence_id long, ids binary, pieces array<struct<offset: long, length: long, doc_id: long, start: long>>"


def _sequences(packed: pd.DataFrame, length: int) -> pd.DataFrame:
    """The padded sequences that packed pieces form; all pieces of a sequence must be there."""
    found: dict[int, tuple[list, list]] = {}
    columns = ("sequence_id", "offset", "length", "doc_id", "start", "ids")
    for sequence, offset, size, doc_id, start, ids in packed.sort_values("offset")[list(columns)].itertuples(index=False):
        texts, places = found.setdefault(sequence, ([], []))
        texts.append(ids)
        places.append((offset, size, None if pd.isna(doc_id) else int(doc_id), start))
    rows = []
    for sequence, (texts, places) in found.items():
        ids = b"".join(texts)
        rows.append((sequence, ids + END_ID.to_bytes(4, "little") * (length - len(ids) // 4), places))
    return pd.DataFrame(rows, columns=["sequence_id", "ids", "pieces"])


def packed_sequences(packed: DataFrame, length: int = LENGTH) -> DataFrame:
    """(sequence_id, ids, pieces): the sequences themselves, for pieces that carry their ids.

    Sequences are padded with the end id to `length`. `pieces` tells whose ids lie where: the offset in the
    sequence, the number of ids, their document and where in it they start.
    """
    return packed.groupBy(F.shiftright("sequence_id", 32)).applyInPandas(lambda group: _sequences(group, length), SEQUENCES)


def pack_sequences(pieces: DataFrame, groups: int, length: int = LENGTH) -> DataFrame:
    """What `packed_sequences` returns for the result of `pack_pieces`; the ids are shuffled only once."""
    return _in_groups(pieces, groups).applyInPandas(lambda group: _sequences(_packed(group, length), length), SEQUENCES)
