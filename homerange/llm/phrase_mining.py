"""Word sequences that occur together far more often than their parts would, per language.

Every sequence of one to four words gets a fingerprint: a polynomial over the words' own fingerprints, which come from
prefix sums of a polynomial over the bytes. A first pass counts fingerprints over the whole corpus and notes the
frequent ones in a bit field of fixed size. A second pass looks at the text again: where a fingerprint is noted,
occurrences are compared word by word with the first one that the task met, and only that one is spelled out.
The counts of spelled phrases are therefore exact, whatever fingerprints collide.

Defined cases: a null or empty text has no words; a null language is `und`; repeated rows count each time;
other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F

from homerange.llm.storage import stored

#: Most words in a phrase.
LONGEST = 4
#: How often a phrase must occur.
MIN_COUNT = 30
#: A phrase goes if a longer one has this share of its occurrences, in per cent.
COVERED = 80
SCALE = 2_000_000

#: Size of the bit field of frequent fingerprints. More fingerprints than fit only mean more phrases to count.
FILTER_BITS = 27
#: Text looked at in one go; it ends at a piece's end.
BLOCK_BYTES = 2**20
#: Text per task that counts fingerprints, and fingerprints a task holds before it passes them on.
SHARD_BYTES = 2**22
HELD = 1_500_000

SPACE, END = ord(" "), ord("\n")
#: Lower-cases A to Z, and makes tabs spaces and the ends of pieces line feeds.
CLEAN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9
)
#: Groups in which phrases are added up, and distinct phrases that a task holds before it passes them on.
PHRASE_GROUPS = 1024
HELD_PHRASES = 500_000
#: Odd factors modulo 2 to the 64th.
BYTE_BASE, WORD_BASE, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9
VALUES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)


class Block:
    """The words of some cleaned text and the fingerprints of their sequences."""

    def __init__(self, data: bytes, lang: str):
        self.data = data
        text = np.frombuffer(data, np.uint8)
        inside = np.zeros(len(text) + 2, np.int8)
        inside[1:-1] = (text != SPACE) & (text != END)
        edges = np.flatnonzero(np.diff(inside))
        self.start, self.end = edges[::2], edges[1::2]
        self.piece = np.cumsum(text == END, dtype=np.int32)[self.start]
        prefix = np.concatenate([np.zeros(1, np.uint64), VALUES[text]])
        prefix[1:] *= powers(BYTE_BASE, len(text))
        np.cumsum(prefix, out=prefix)
        self.words = prefix[self.end] - prefix[self.start]
        self.words *= powers(pow(BYTE_BASE, -1, 2**64), len(text))[self.start]
        self.lang = np.uint64(hash_text(lang))

    def fingerprints(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where sequences of `size` words start, and their fingerprints."""
        count = max(0, len(self.start) - size + 1)
        total = np.full(count, self.lang)
        for i in range(size):
            total = total * np.uint64(WORD_BASE) + self.words[i : i + count]
        whole = np.flatnonzero(self.piece[:count] == self.piece[size - 1 : size - 1 + count])
        total = total[whole] * np.uint64(MIX)
        return whole, (total ^ (total >> np.uint64(32))) * np.uint64(BYTE_BASE)

    def word_ids(self) -> np.ndarray:
        """For each word, the first equal one. Equal fingerprints are compared byte by byte."""
        _, first, group = np.unique(self.words, return_index=True, return_inverse=True)
        ids = first[group]
        known: dict[bytes, int] = {}
        for i in np.flatnonzero(~self._same(np.arange(len(ids)), ids)):
            ids[i] = known.setdefault(self.phrase(i, 1), i)
        return ids

    def _same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        length = self.end[a] - self.start[a]
        same = length == self.end[b] - self.start[b]
        eights = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        left, at = np.flatnonzero(same & (a != b)), 0
        while len(left):
            unused = np.clip(8 - (length[left] - at), 0, 7).astype(np.uint64) * np.uint64(8)
            differ = (eights[self.start[a[left]] + at] ^ eights[self.start[b[left]] + at]) << unused
            same[left[differ != 0]] = False
            at += 8
            left = left[(differ == 0) & (length[left] > at)]
        return same

    def phrase(self, at: int, size: int) -> bytes:
        return b" ".join(self.data[self.start[i] : self.end[i]] for i in range(at, at + size))


def powers(base: int, count: int) -> np.ndarray:
    """The first `count` powers of `base`, modulo 2 to the 64th."""
    found = np.full(count, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, out=found)


def hash_text(text: str) -> int:
    value = 0
    for byte in text.encode():
        value = (value * BYTE_BASE + byte + 1) % 2**64
    return value


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Block]]:
    """The texts of each language, in blocks that end where a piece ends."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            data, at = "\n".join(texts).encode().translate(CLEAN), 0
            while at < len(data):
                end = data.find(b"\n", at + BLOCK_BYTES)
                end = len(data) if end < 0 else end
                yield lang, Block(data[at:end], lang)
                at = end


def summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, with their counts added up."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
    return hashes[first], np.add.reduceat(counts[order], first) if len(first) else counts


def packed(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Ordered hashes as differences, with their like bytes side by side, and the counts."""
    steps = np.diff(hashes, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)
    return zstandard.compress(steps.T.tobytes() + counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(blob: bytes) -> tuple[np.ndarray, np.ndarray]:
    columns = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(2, 8, -1)
    steps, counts = (np.ascontiguousarray(column.T).reshape(-1) for column in columns)
    return np.cumsum(steps.view("<u8"), dtype=np.uint64), counts.view("<i8")


def frequent_fingerprints(texts: DataFrame, min_count: int, shard_bytes: int = SHARD_BYTES) -> bytes:
    """A bit field of FILTER_BITS bits with those set in which a frequent phrase's fingerprint begins."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = min(FILTER_BITS - 3, max(1, (size // shard_bytes).bit_length()))

    def shards(kept: list) -> Iterator[pd.DataFrame]:
        hashes, counts = summed(*map(np.concatenate, zip(*kept, strict=True)))
        bounds = np.flatnonzero(np.diff(hashes >> np.uint64(64 - shard_bits), prepend=np.uint64(2**63)))
        rows = [(int(hashes[a]) >> (64 - shard_bits), packed(hashes[a:b], counts[a:b])) for a, b in zip(bounds, [*bounds[1:], len(hashes)], strict=True)]
        yield pd.DataFrame(rows, columns=["shard", "blob"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, held = [], 0
        for _, block in blocks(batches):
            hashes = np.concatenate([block.fingerprints(n)[1] for n in range(1, LONGEST + 1)])
            if len(hashes):
                hashes.sort()
                first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
                kept.append((hashes[first], np.diff(first, append=len(hashes))))
                held += len(first)
            if held > HELD:
                yield from shards(kept)
                kept, held = [], 0
        if kept:
            yield from shards(kept)

    def note(group: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = summed(*map(np.concatenate, zip(*map(unpacked, group["blob"]), strict=True)))
        bits = np.zeros(2 ** (FILTER_BITS - shard_bits), bool)
        inside = (hashes[counts >= min_count] << np.uint64(shard_bits)) >> np.uint64(64 - FILTER_BITS + shard_bits)
        bits[inside] = True
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    noted = texts.mapInPandas(count, "shard long, blob binary").groupBy("shard").applyInPandas(note, "shard long, bits binary")
    field = bytearray(2 ** (FILTER_BITS - 3))
    each = len(field) >> shard_bits
    for row in noted.toLocalIterator():
        field[row.shard * each : (row.shard + 1) * each] = row.bits
    return bytes(field)


def listed(frames: Iterator[pd.DataFrame], groups: int = PHRASE_GROUPS) -> Iterator[pd.DataFrame]:
    """Counted phrases with one row per language and group: the phrases, parted by line feeds, and their counts."""
    for frame in frames:
        parts = defaultdict(lambda: ([], []))
        for lang, phrase, n in zip(frame["lang"], frame["phrase"], frame["count"], strict=True):
            text = phrase.encode()
            phrases, counts = parts[lang, crc32(text) % groups]
            phrases.append(text)
            counts.append(n)
        rows = [(*key, zstandard.compress(b"\n".join(phrases), 1), np.array(n, "<i8").tobytes()) for key, (phrases, n) in parts.items()]
        yield pd.DataFrame(rows, columns=["lang", "group", "phrases", "counts"])


def added_up(group: pd.DataFrame, min_count: int) -> pd.DataFrame:
    """Phrases of one language and group with `min_count` occurrences or more, and the count of all words."""
    total = Counter()
    for phrases, counts in zip(group["phrases"], group["counts"], strict=True):
        for phrase, n in zip(zstandard.decompress(phrases).split(b"\n"), np.frombuffer(counts, "<i8").tolist(), strict=True):
            total[phrase] += n
    kept = [(p.count(b" ") + 1 if p else 0, p.decode(), n) for p, n in total.items() if n >= min_count or not p]
    rows = pd.DataFrame(kept, columns=["size", "phrase", "count"])
    return rows.assign(lang=group["lang"].iloc[0])[["lang", "size", "phrase", "count"]]


def spelled_phrases(batches: Iterator[pd.DataFrame], field: bytes) -> Iterator[pd.DataFrame]:
    """Counts of the phrases whose fingerprints are noted in `field`, and as size 0 of all words."""
    noted, found = np.frombuffer(field, np.uint8), defaultdict(Counter)

    def rows() -> pd.DataFrame:
        rows = [(lang, size, phrase.decode(), n) for (lang, size), counts in found.items() for phrase, n in counts.items()]
        return pd.DataFrame(rows, columns=["lang", "size", "phrase", "count"])

    for lang, block in blocks(batches):
        ids = block.word_ids()
        found[lang, 0][b""] += len(ids)
        for size in range(1, LONGEST + 1):
            at, hashes = block.fingerprints(size)
            bit = hashes >> np.uint64(64 - FILTER_BITS)
            known = np.flatnonzero(noted[bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7))).astype(np.uint8) & 1)
            at, hashes = at[known], hashes[known]
            _, first, group, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            leader = at[first[group]]
            other = np.flatnonzero(np.any([ids[at + i] != ids[leader + i] for i in range(size)], axis=0))
            np.subtract.at(count, group[other], 1)
            counts = found[lang, size]
            for place, n in zip(at[first].tolist(), count.tolist(), strict=True):
                counts[block.phrase(place, size)] += n
            for place in at[other].tolist():
                counts[block.phrase(place, size)] += 1
        if sum(map(len, found.values())) > HELD_PHRASES:
            yield rows()
            found.clear()
    yield rows()


def phrase_counts(documents: DataFrame, min_count: int = MIN_COUNT, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(lang, size, phrase, count): all phrases of up to four words with `min_count` occurrences or more.

    The row of size 0 counts all words of the language.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    field = texts.sparkSession.sparkContext.broadcast(frequent_fingerprints(texts, min_count, shard_bytes))
    counted = texts.mapInPandas(lambda batches: listed(spelled_phrases(batches, field.value)), "lang string, group int, phrases binary, counts binary")
    return counted.groupBy("lang", "group").applyInPandas(lambda group: added_up(group, min_count), "lang string, size int, phrase string, count long")


def collocations(documents: DataFrame, top: int = 2000, min_count: int = MIN_COUNT, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The `top` phrases of each language whose words hold together most.

    A phrase cut in two scores SCALE times its count by the sum of its parts' counts; its weakest cut decides
    (`left` and `right` are the counts there). Phrases that mostly occur inside a longer one are left out.
    """
    known = stored(phrase_counts(documents, min_count, shard_bytes))
    phrases = known.where("size > 0").withColumn("words", F.split("phrase", " "))
    candidates = phrases.where("size > 1")

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", part(F.lit(1), F.col("cut"))).withColumn("rest", part(F.col("cut") + 1, F.col("size") - F.col("cut")))
    counts = phrases.select("lang", "phrase", "count")
    for name, side in (("first", "left"), ("rest", "right")):
        cuts = cuts.join(counts.toDF("lang", name, side), ["lang", name])
    cuts = cuts.withColumn("score", F.expr(f"(CAST({SCALE} AS DECIMAL(7, 0)) * CAST(count AS DECIMAL(19, 0))) DIV (CAST(left AS DECIMAL(19, 0)) + right)"))
    weakest = cuts.groupBy("lang", "phrase", "count").agg(F.min(F.struct("score", "cut", "left", "right")).alias("weakest"))

    inner = candidates.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    covering = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("count").alias("longer"))
    covered = F.expr(f"100 * CAST(longer AS DECIMAL(19, 0)) >= {COVERED} * CAST(count AS DECIMAL(19, 0))")
    own = weakest.join(covering, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    scored = own.select("lang", "phrase", "count", "weakest.left", "weakest.right", "weakest.score")
    ranked = scored.selectExpr("*", "row_number() OVER (PARTITION BY lang ORDER BY score DESC, count DESC, phrase) AS rank").where(F.col("rank") <= top)
    words = known.where("size = 0").select("lang", F.col("count").alias("n_words"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "count", "left", "right", "n_words", "score")
