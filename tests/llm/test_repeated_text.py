"""Removal of repeated passages against a brute-force search. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
import zstandard

from homerange.llm import repeated_text


@pytest.mark.parametrize("limit", [repeated_text.ANCHOR_STRINGS, 1])
def test_removed_bytes_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(repeated_text, "ANCHOR_STRINGS", limit)
    monkeypatch.setattr(repeated_text, "SAMPLED", 1.0)
    random = np.random.default_rng(8)
    letters = np.array(list("abcdeé \n"))
    make = lambda n: "".join(random.choice(letters, n))
    shared, base = make(140), make(900)
    texts = [make(300) + shared + make(90), base, base, base[:400] + "X" + base[401:], shared[:49], shared[5:60], None, "", "ab" * 200]
    texts += [make(60) + shared[20:90] + make(10) + base[100:170], "ab" * 90, "a" * 49, shared * 2, make(5000)]
    strings: dict[bytes, int] = {}
    expected = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 49):
            if strings.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = True
        kept = bytes(b for b, lost in zip(data, gone, strict=False) if not lost)
        expected[i] = (len(data), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), kept)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.drop_repeated_text(frame).collect()}
    assert got == expected
    assert repeated_text.drop_repeated_text(frame.where("false")).count() == 0


def test_strings_with_one_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(repeated_text, "string_hashes", lambda tables, start, end: np.zeros(len(start), np.uint64))
    data = np.frombuffer(b"12345678abcd12345678abce12345678abcd", np.uint8)
    found = repeated_text.repeats_of_smaller(data, np.array([0, 12, 24]), np.full(3, 12), np.array([1, 2, 3]))
    assert found.tolist() == [False, False, True]


def test_only_strings_that_can_repeat_are_sorted(monkeypatch):
    sizes, sort = [], repeated_text.sort_strings
    monkeypatch.setattr(repeated_text, "sort_strings", lambda strings, ids: sizes.append(len(ids)) or sort(strings, ids))
    data = np.random.default_rng(2).integers(97, 123, 5000).astype(np.uint8)
    data[4000:4100] = data[:100]
    start, ids = np.arange(0, 5000, 50), np.arange(100) // 2
    found = repeated_text.repeats_of_smaller(data, start, np.full(100, 50), ids)
    assert np.flatnonzero(found).tolist() == [80, 81]
    assert sizes == [4]


def test_shared_anchors_come_in_one_row_per_text(spark):
    random = np.random.default_rng(3)
    passage = "".join(random.choice(list("abcdefgh"), 2000))
    texts = spark.createDataFrame([(i, False, passage) for i in range(20)], "key long, last boolean, text string").repartition(4)
    found = repeated_text.shared_anchors(texts, 16, np.zeros(0, np.int64)).collect()
    data = np.frombuffer(passage.encode(), np.uint8)
    marks = repeated_text._mark(repeated_text.cut_chunks(data, np.zeros(2000, np.int8))[2])
    assert sorted(row.key for row in found) == list(range(20))
    assert all(set(np.frombuffer(row.marks, np.uint32)) == set(marks) for row in found)


def test_merge_sort_orders_suffixes_and_joins_equal_ones():
    random = np.random.default_rng(5)
    data = random.integers(97, 99, 4000).astype(np.uint8)
    start = random.integers(0, 3900, 3000)
    length = random.integers(1, 100, 3000)
    ids = random.integers(0, 500, 3000)
    texts = [data[a : a + n].tobytes() for a, n in zip(start, length, strict=True)]
    order, leader = repeated_text.sort_strings(repeated_text.Strings(data, start, length), ids)
    assert [texts[i] for i in order] == sorted(set(texts))
    least = {text: min(i for i, other in zip(ids, texts, strict=True) if other == text) for text in set(texts)}
    assert [(texts[i], ids[i]) for i in leader] == [(text, least[text]) for text in texts]


def test_rows_without_or_with_repeated_ids(spark):
    random = np.random.default_rng(6)
    make = lambda n: "".join(random.choice(list("abcdefgh"), n))
    passage, other = make(200), make(80)
    rows = [(1, passage + make(30)), (None, make(10) + passage), (None, other), (None, make(400) + other), (2, make(9)), (2, make(70) + passage)]
    found = repeated_text.drop_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in found) == [
        (0, 80, 0), (0, 210, 200), (0, 480, 0), (1, 230, 0), (2, 9, 0), (2, 270, 200),
    ]


def test_strings_around_a_common_phrase_are_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "ANCHOR_STRINGS", 2000)
    monkeypatch.setattr(repeated_text, "SAMPLED", 1.0)
    random = np.random.default_rng(4)
    make = lambda n: "".join(random.choice(list("abcdefghijklmnop"), n))
    around = lambda phrase, n: [make(34) + phrase + make(34) for _ in range(n)]

    def anchored(phrase: str) -> int:
        """How many strings around the phrase have one anchor."""
        text = np.frombuffer("".join(around(phrase, 20)).encode(), np.uint8)
        start, end, anchor = repeated_text.cut_chunks(text, np.arange(len(text)) // 84)
        return np.bincount(np.unique(anchor, return_inverse=True)[1], end - start - 49).max()

    texts = around(max((make(repeated_text.ANCHOR) for _ in range(200)), key=anchored), 3000)
    common = repeated_text.common_anchors(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = pd.DataFrame({"key": range(3000), "last": False, "text": texts})
    (plain,) = repeated_text._blocks([rows])
    _, _, anchors = repeated_text.cut_chunks(plain.data, plain.row)
    block = plain._replace(marks=[np.unique(repeated_text._mark(anchors))] * 3000)

    def largest_shard(anchors: np.ndarray) -> int:
        strings = np.zeros(50, int)
        for shard, count, blob in repeated_text._block_rows(block, 50, anchors):
            length = np.frombuffer(zstandard.decompress(blob), repeated_text.HEAD, count)["length"]
            strings[shard] += (length - repeated_text.LENGTH + 1).sum()
        return strings.max()

    assert len(common) == 1
    assert largest_shard(common) < 5_000 < largest_shard(common[:0])
