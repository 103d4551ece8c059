"""Remove passages that an earlier document already holds, byte for byte.

A byte goes if it lies in a string of `LENGTH` bytes that also starts in a document with a smaller id.

1. In every such string, the `ANCHOR` bytes with the smallest hash are its anchor. Neighbouring strings mostly share
   their anchor, so a text falls into short overlapping chunks, one for each anchor. Equal strings have equal anchors.
2. Short marks of the anchors are exchanged first. Only chunks whose anchor occurs in two documents can hold a
   repeated string; the text of all others is never sent.
3. The remaining chunks meet in shards, by anchor. There a merge sort brings equal strings together; strings whose hash
   no other document has are left out, as they have no equals. It compares two
   suffixes by a binary search for their common extension on prefix polynomial hashes. The sorted order and all equal
   strings are then checked byte for byte, so no collision of hashes can change the result.
4. Whole chunks are sorted first. Single strings are sorted only for anchors with different surroundings.
5. Common phrases can be the anchor of very many strings with different surroundings. A sample of the text finds
   such anchors; their chunks are cut into single strings, each dealt out by the hash of all its bytes, which still
   brings equal strings together. The sample only decides how the work is spread, never what is found.
6. A chunk that an earlier document of the same block repeats whole is settled there and isn't sent.

Defined cases: null texts are empty; texts shorter than `LENGTH` lose nothing; rows without an id come last; rows with
one id, or with none, are one document to each other. Other columns are not carried along.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F

LENGTH = 50
ANCHOR = 16
#: Bytes of text that a task cuts at once, and bytes of text for each shard of chunks and of marks; all bound a task's memory.
BLOCK_BYTES = 1 << 21
SHARD_BYTES = 1 << 22
MARK_BYTES = 1 << 26
#: Strings of one anchor from which they are dealt out singly, and the share and slice length of the text sampled for that.
ANCHOR_STRINGS = 1 << 20
SAMPLED = 1 / 64
SLICE = 1 << 16
BASE = 0x9E3779B97F4A7C15
MIXER = np.uint64(0xBF58476D1CE4E5B9)
PLACE = np.uint64((1 << 22) - 1)
LAST = np.iinfo(np.int64).max
#: Where a chunk lies: row key, whether the row has no id, checksum of its text, mark of the anchor, place in the text.
#: A negative length: settled in its block.
HEAD = np.dtype([("key", "<i8"), ("last", "?"), ("body", "<u4"), ("mark", "<u4"), ("start", "<i4"), ("length", "<i4")])
#: For 0 to 8 valid bytes of a word, the mask that blanks the others.
MASKS = np.array([((1 << 8 * n) - 1) << (64 - 8 * n) for n in range(9)], np.uint64)


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial hashes of all prefixes, and the factors that move a hash to the origin."""
    factors, inverse = (np.full(len(data) + 1, base, np.uint64) for base in (BASE, pow(BASE, -1, 1 << 64)))
    factors[0] = inverse[0] = 1
    powers = np.cumprod(factors, dtype=np.uint64)
    values = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=values[1:])
    return values, np.cumprod(inverse, dtype=np.uint64)


def string_hashes(tables: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    values, inverse = tables
    return (values[end] - values[start]) * inverse[start]


def words_at_all_places(data: np.ndarray) -> np.ndarray:
    """For each place the next eight bytes as one number that sorts like them; zeros follow the end."""
    words = np.concatenate([data, np.zeros(128, np.uint8)])
    for size in (1, 2, 4):
        wide = words[:-size].astype(f"u{2 * size}")
        wide <<= 8 * size
        wide |= words[size:]
        words = wide
    return words


class Strings:
    """Substrings of `data`, compared by prefix hashes or byte for byte."""

    def __init__(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, hashes: tuple[np.ndarray, np.ndarray] | None = None) -> None:
        self.data, self.start, self.length = data, start.astype(np.int64), length.astype(np.int64)
        self.words, self.hashes = words_at_all_places(data), hashes or prefix_hashes(data)

    def _word(self, strings: np.ndarray, at: int) -> np.ndarray:
        valid = np.clip(self.length[strings] - at, 0, 8)
        return self.words[np.where(valid > 0, self.start[strings] + at, 0)] & MASKS[valid]

    def lead_ranks(self) -> np.ndarray:
        """Dense ranks of the strings' first eight bytes."""
        return np.unique(self._word(np.arange(len(self.start)), 0), return_inverse=True)[1].astype(np.int64)

    def order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Sign of a - b for pairs of strings, from a binary search for their common extension."""
        left, right = self.start[a], self.start[b]
        shorter = np.minimum(self.length[a], self.length[b])
        low, high = np.zeros(len(a), np.int64), shorter.copy()
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = string_hashes(self.hashes, left, left + middle) == string_hashes(self.hashes, right, right + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        inside = low < shorter
        at = np.where(inside, low, 0)
        byte = np.sign(self.data[left + at].astype(np.int64) - self.data[right + at])
        return np.where(inside, byte, np.sign(self.length[a] - self.length[b]))

    def checked_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The same from the bytes themselves."""
        sign = np.sign(self.length[a] - self.length[b])
        for at in range((int(self.length.max(initial=0)) - 1) // 8 * 8, -1, -8):
            left, right = self._word(a, at), self._word(b, at)
            sign = np.where(left == right, sign, np.where(left < right, -1, 1))
        return sign


def sort_strings(strings: Strings, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge sort: (distinct strings in order, for each string the equal one with the smallest id)."""
    lead, leader = strings.lead_ranks(), np.arange(len(ids))
    order, run = np.arange(len(ids)), np.arange(len(ids))
    while len(run) and run[-1] > 0:
        pair, right = run >> 1, (run & 1).astype(bool)
        ours, theirs = order[~right], order[right]
        # Strings of the other run with the same first bytes; the place among them is searched by comparisons.
        key, other = pair[~right] << 32 | lead[ours], pair[right] << 32 | lead[theirs]
        low, high = np.searchsorted(other, key, "left"), np.searchsorted(other, key, "right")
        equal = np.full(len(ours), -1)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            sign = strings.order(ours[open_], theirs[middle])
            equal[open_[sign == 0]] = middle[sign == 0]
            low[open_] = np.where(sign > 0, middle + 1, np.where(sign == 0, middle, low[open_]))
            high[open_] = np.where(sign > 0, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        found = np.flatnonzero(equal >= 0)  # equal strings become one: that with the smaller id
        a, b = ours[found], theirs[equal[found]]
        smaller = np.where(ids[a] <= ids[b], a, b)
        leader[a], leader[b], ours[found] = smaller, smaller, smaller
        merged, runs = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        mine = np.zeros(len(order), bool)
        mine[np.arange(len(ours)) + low] = True
        merged[mine], merged[~mine], runs[mine], runs[~mine] = ours, theirs, pair[~right], pair[right]
        stays = np.ones(len(order), bool)
        stays[np.flatnonzero(~mine)[equal[found]]] = False
        order, run = merged[stays], runs[stays]
    while (leader[leader] != leader).any():
        leader = leader[leader]
    return order, leader


def _possible_repeats(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Indices of the strings whose hash also belongs to a string with another id."""
    order = np.argsort(hashes)
    sorted_hashes, sorted_ids = hashes[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]]))
    several = np.minimum.reduceat(sorted_ids, first) != np.maximum.reduceat(sorted_ids, first)
    return np.sort(order[np.repeat(several, np.diff(first, append=len(order)))])


def repeats_of_smaller(data: np.ndarray, start: np.ndarray, length: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which strings of `data` are equal to one with a smaller id.

    Equal strings have equal hashes, so only strings that share theirs with another id are sorted and compared.
    """
    repeated = np.zeros(len(ids), bool)
    if len(ids):
        tables = prefix_hashes(data)
        chosen = _possible_repeats(string_hashes(tables, start, start + length), ids)
        if len(chosen):
            repeated[chosen] = _repeats_among(Strings(data, start[chosen], length[chosen], tables), ids[chosen])
    return repeated


def _repeats_among(strings: Strings, ids: np.ndarray) -> np.ndarray:
    order, leader = sort_strings(strings, ids)
    follower = np.flatnonzero(leader != np.arange(len(ids)))
    if (strings.checked_order(order[:-1], order[1:]) < 0).all() and not strings.checked_order(follower, leader[follower]).any():
        return ids > ids[leader]
    least: dict[bytes, int] = {}  # different strings with one hash: decide by their bytes
    texts = [strings.data[a : a + n].tobytes() for a, n in zip(strings.start, strings.length, strict=True)]
    for text, i in zip(texts, ids, strict=True):
        least[text] = min(i, least.get(text, i))
    return ids > np.array([least[text] for text in texts], np.int64)


def _runs(member: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of members with equal keys."""
    joined = member[1:] & member[:-1]
    for key in keys:
        joined = joined & (key[1:] == key[:-1])
    at = np.flatnonzero(member)
    before, after = np.concatenate([[False], joined]), np.concatenate([joined, [False]])
    return at[~before[at]], at[~after[at]]


def cut_chunks(data: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, anchor hash) of the chunks; `row` tells for each byte which text it belongs to."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    words = words_at_all_places(data)
    count = len(data) - ANCHOR + 1
    grams = words[:count] * np.uint64(BASE)
    grams = ((grams ^ (grams >> np.uint64(29))) + words[ANCHOR - 8 : count + ANCHOR - 8]) * np.uint64(0x94D049BB133111EB)
    grams = (grams ^ (grams >> np.uint64(32))) * MIXER
    least, width, span = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    anchor = (least & PLACE).astype(np.int64)
    whole = row[: len(anchor)] == row[LENGTH - 1 :]
    first, last = _runs(whole, anchor, row[: len(anchor)])
    return first, last + LENGTH, _spread(grams[anchor[first]])


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Hashes as non-negative numbers whose high and low halves are both evenly spread."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * MIXER
    return ((mixed ^ (mixed >> np.uint64(32))) >> np.uint64(1)).astype(np.int64)


def _mark(anchor: np.ndarray) -> np.ndarray:
    return (anchor & 0xFFFFFFFF).astype(np.uint32)


def _shard(anchor: np.ndarray, shards: int) -> np.ndarray:
    return (anchor >> 32) % shards


def _slices(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices of all bytes of the strings, one string after the other."""
    begin = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(start - begin, length)


class Block(NamedTuple):
    """Texts, or parts of long ones, that a task cuts at once."""

    rows: np.ndarray  # HEAD of each part; `start` is its place in the text
    data: np.ndarray
    row: np.ndarray  # for each byte, its part
    marks: list[np.ndarray]  # for each part, the marks of anchors that other documents share


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[Block]:
    def block() -> Block:
        sizes = [len(part) for part in parts]
        return Block(np.array(rows, HEAD), np.frombuffer(b"".join(parts), np.uint8), np.repeat(np.arange(len(parts)), sizes), marks)

    rows, parts, marks, size = [], [], [], 0
    for batch in batches:
        shared = batch["marks"] if "marks" in batch else [None] * len(batch)
        for key, last, text, found in zip(batch["key"], batch["last"], batch["text"], shared, strict=True):
            data = (text or "").encode("utf-8", "surrogatepass")
            body = zlib.crc32(data)
            known = np.frombuffer(found or b"", np.uint32)
            for at in range(0, max(len(data) - LENGTH + 1, 0), BLOCK_BYTES):
                part = data[at : at + BLOCK_BYTES + LENGTH - 1]
                if size and size + len(part) > BLOCK_BYTES + LENGTH:
                    yield block()
                    rows, parts, marks, size = [], [], [], 0
                rows.append((key, last, body, 0, at, len(part)))
                parts.append(part)
                marks.append(known)
                size += len(part)
    if rows:
        yield block()


def common_anchors(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the anchors that about `ANCHOR_STRINGS` strings or more have."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["part"]:
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                start, end, anchor = cut_chunks(data, np.zeros(len(data), np.int8))
                yield pd.DataFrame({"anchor": anchor, "n": end - start - LENGTH + 1})

    slices = texts.select("text", F.explode(F.expr(f"sequence(0, int(length(text) div {SLICE}))")).alias("at"))
    parts = slices.where(F.rand(7) < SAMPLED).select(F.expr(f"substring(text, at * {SLICE} + 1, {SLICE})").alias("part"))
    sums = parts.mapInPandas(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    found = sums.where(F.col("n") >= ANCHOR_STRINGS * SAMPLED).select("anchor").toPandas()
    return np.sort(found["anchor"].to_numpy(np.int64))


def _by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(shard, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        if len(part):
            yield int(shard[part[0]]), part


def _pack_marks(key: np.ndarray, mark: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(key, prepend=0).tobytes() + mark.tobytes(), 1)


def _unpack_marks(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys, marks = [], []
    for count, blob in zip(rows["count"], rows["marks"], strict=True):
        packed = zstandard.decompress(blob)
        keys.append(np.cumsum(np.frombuffer(packed, np.int64, count)))
        marks.append(np.frombuffer(packed, np.uint32, count, 8 * count))
    return np.concatenate(keys), np.concatenate(marks)


def shared_anchors(texts: DataFrame, shards: int, common: np.ndarray) -> DataFrame:
    """(key, marks): for each row key the marks of its anchors that another document has too, but for common ones.

    Marks are compared in shards by anchor and return in shards by key. Both ways many texts share a row, so that the
    number of rows doesn't depend on how many shards a text's anchors lie in.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            start, _, anchor = cut_chunks(block.data, block.row)
            rare = ~np.isin(anchor, common)
            keys, anchor = block.rows["key"][block.row[start[rare]]], anchor[rare]
            sent = [(shard, len(part), _pack_marks(keys[part], _mark(anchor[part]))) for shard, part in _by_shard(_shard(anchor, shards))]
            yield pd.DataFrame(sent, columns=["shard", "count", "marks"])

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        key, mark = _unpack_marks(shard)
        order = np.argsort(mark, kind="stable")
        key, mark = key[order], mark[order]
        first = np.flatnonzero(np.diff(mark, prepend=mark[0] ^ 1))
        shared = np.minimum.reduceat(key, first) != np.maximum.reduceat(key, first)
        chosen = np.repeat(shared, np.diff(first, append=len(key)))
        key, mark = key[chosen], mark[chosen]
        order = np.argsort(key, kind="stable")
        key, mark = key[order], mark[order]
        found = [(home, len(part), _pack_marks(key[part], mark[part])) for home, part in _by_shard(_spread(key.astype(np.uint64)) % shards)]
        return pd.DataFrame(found, columns=["home", "count", "marks"])

    def gather(home: pd.DataFrame) -> pd.DataFrame:
        key, mark = _unpack_marks(home)
        order = np.argsort(key, kind="stable")
        key, packed = key[order], mark[order].tobytes()
        edges = np.concatenate([np.flatnonzero(np.diff(key, prepend=key[0] ^ 1)), [len(key)]])
        found = [packed[4 * a : 4 * b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
        return pd.DataFrame({"key": key[edges[:-1]], "marks": found})

    sent = texts.mapInPandas(send, "shard long, count int, marks binary")
    found = sent.groupBy("shard").applyInPandas(compare, "home long, count int, marks binary")
    return found.groupBy("home").applyInPandas(gather, "key long, marks binary")


def _shared_chunks(block: Block, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chunks with shared anchors; those of common anchors are cut into single strings under the hash of the string."""
    start, end, anchor = cut_chunks(block.data, block.row)
    large = np.isin(anchor, common)
    wanted = np.repeat(np.arange(len(block.marks)), [len(marks) for marks in block.marks]) << 32 | np.concatenate(block.marks)
    small = ~large & np.isin(block.row[start] << 32 | _mark(anchor), wanted)
    single = _slices(start[large], (end - start)[large] - LENGTH + 1)
    hashes = string_hashes(prefix_hashes(block.data), single, single + LENGTH) if large.any() else np.zeros(0, np.uint64)
    parts = (start[small], single), (end[small], single + LENGTH), (anchor[small], _spread(hashes))
    return tuple(np.concatenate(part) for part in parts)


def _ids(head: np.ndarray) -> np.ndarray:
    return np.where(head["last"], LAST, head["key"])


def _block_rows(block: Block, shards: int, common: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """(shard, number of chunks, packed chunks) of one block."""
    start, end, anchor = _shared_chunks(block, common)
    shift = block.rows["start"] - (np.cumsum(block.rows["length"]) - block.rows["length"])
    head = block.rows[block.row[start]]
    head["mark"], head["start"], head["length"] = _mark(anchor), start + shift[block.row[start]], end - start
    known = repeats_of_smaller(block.data, start, end - start, _ids(head))
    if known.any():  # settled here: only the places are sent, joined where they overlap, to any one shard
        edges = np.bincount(start[known], minlength=len(block.row) + 1) - np.bincount(end[known], minlength=len(block.row) + 1)
        first, last = _runs(np.cumsum(edges)[:-1] > 0, block.row)
        places = block.rows[block.row[first]]
        places["start"], places["length"] = first + shift[block.row[first]], first - last - 1
        yield int(_shard(anchor[known][:1], shards)[0]), len(places), zstandard.compress(places.tobytes(), 3)
    new = np.flatnonzero(~known)
    for shard, part in _by_shard(_shard(anchor[new], shards)):
        chosen = new[part]
        packed = head[chosen].tobytes() + block.data[_slices(start[chosen], (end - start)[chosen])].tobytes()
        yield shard, len(part), zstandard.compress(packed, 3)


def _repeated_spans(shard: pd.DataFrame) -> pd.DataFrame:
    heads, texts = [], []
    for count, blob in zip(shard["count"], shard["chunks"], strict=True):
        packed = zstandard.decompress(blob)
        heads.append(np.frombuffer(packed, HEAD, count))
        texts.append(packed[count * HEAD.itemsize :])
    head, data = np.concatenate(heads), np.frombuffer(b"".join(texts), np.uint8)
    known, head = head[head["length"] < 0], head[head["length"] > 0]
    length, ids = head["length"].astype(np.int64), _ids(head)
    begin = np.cumsum(length) - length
    whole = repeats_of_smaller(data, begin, length, ids)
    # Strings of other chunks can only be repeated where their anchor has several documents left.
    rest = np.flatnonzero(~whole)
    rest = rest[np.argsort(head["mark"][rest], kind="stable")]
    if len(rest):
        first = np.flatnonzero(np.diff(head["mark"][rest].astype(np.int64), prepend=-1))
        several = np.minimum.reduceat(ids[rest], first) != np.maximum.reduceat(ids[rest], first)
        rest = rest[np.repeat(several, np.diff(first, append=len(rest)))]
    windows = length[rest] - LENGTH + 1
    at, chunk = _slices(begin[rest], windows), np.repeat(rest, windows)
    repeated = repeats_of_smaller(data, at, np.full(len(at), LENGTH), ids[chunk])
    first, last = _runs(repeated, chunk)
    inner, start = head[chunk[first]], at[first] - begin[chunk[first]]
    found = [
        (head[whole], head["start"][whole], length[whole]),
        (inner, inner["start"] + start, last - first + LENGTH),
        (known, known["start"], -known["length"]),
    ]
    columns = [{"key": rows["key"], "body": rows["body"].astype(np.int64), "start": a, "end": a + n} for rows, a, n in found]
    return pd.concat([pd.DataFrame(part) for part in columns])


def _keyed(documents: DataFrame) -> DataFrame:
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))))
    return documents.select(key.alias("key"), F.col("doc_id").isNull().alias("last"), "text")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(key, spans): for each row key with repeats, the covered ranges in bytes; they may overlap.

    A span names the checksum of its text, since rows with one id can have different texts.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    common = common_anchors(texts) if total >= ANCHOR_STRINGS else np.zeros(0, np.int64)
    marks = shared_anchors(texts, total // MARK_BYTES + 1, common)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            yield pd.DataFrame(_block_rows(block, total // SHARD_BYTES + 1, common), columns=["shard", "count", "chunks"])

    chunks = texts.join(marks.hint("shuffle_hash"), "key", "left").mapInPandas(cut, "shard long, count int, chunks binary")
    spans = chunks.groupBy("shard").applyInPandas(_repeated_spans, "key long, body long, start long, end long")
    return spans.groupBy("key").agg(F.collect_list(F.struct("body", "start", "end")).alias("spans"))


def drop_repeated_text(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document; `kept` holds the remaining bytes.

    Both joins with the texts have one key and one form, so that Spark shuffles the texts once and reads them twice.
    """

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, last, text, found in zip(batch["key"], batch["last"], batch["text"], batch["spans"], strict=True):
                data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
                body = zlib.crc32(data) if found is not None else 0
                spans = [(span["start"], span["end"]) for span in found if span["body"] == body] if found is not None else []
                edges = np.zeros(len(data) + 1, np.int64)
                if spans:
                    start, end = np.array(spans).T
                    edges = np.bincount(start, minlength=len(edges)) - np.bincount(end, minlength=len(edges))
                gone = np.cumsum(edges)[:-1] > 0
                runs = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((None if last else key, len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            frame = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
            yield frame.astype({"doc_id": "Int64"})

    texts = _keyed(documents)
    joined = texts.join(repeated_spans(texts).hint("shuffle_hash"), "key", "left")
    return joined.mapInPandas(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
