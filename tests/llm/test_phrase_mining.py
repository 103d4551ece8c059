"""Phrases and their scores against a plain count of all word sequences. All texts are made up for the tests."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from homerange.llm import phrase_mining

SCHEMA = "doc_id long, text string, lang string, count long, phrase string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def texts() -> list[tuple]:
    random = np.random.default_rng(3)
    words = ["New", "york", "Ünder", "ÉTÉ", "a", "the", "longer-word-than-eight", "longer-word-than-eighT2", "of", "\x01", "x\xa0y"]
    rows = []
    for i in range(300):
        picked = [words[k] for k in (random.zipf(1.4, 60) - 1) % len(words)]
        gaps = random.choice([" ", "  ", "\t", ", ", "\n", "."], len(picked), p=[0.8, 0.05, 0.05, 0.04, 0.03, 0.03])
        rows.append((i, "".join(w + g for w, g in zip(picked, gaps)) + " new york city hall", [None, "und", "en", ""][i % 4], 1, "own"))
    return [*rows, rows[2], (None, None, "en", 1, ""), (1, "", None, 1, ""), (2, "only here", "xx", 1, ""), (3, "z " * 5000, "en", 1, "")]


def expected(rows: list[tuple], top: int, least: int) -> list[tuple]:
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und" if lang is None else lang] += len(words)
            for n in range(1, 5):
                found["und" if lang is None else lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, count in found.items():
        common = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in common.items():
            if any(100 * b >= 80 * a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in common.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_collocations_match_a_plain_count(spark):
    rows = texts()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = phrase_mining.collocations(frame, top=25, shard_bytes=10_000).collect()
    assert sorted(map(tuple, got)) == expected(rows, 25, phrase_mining.MIN_COUNT)


def test_colliding_words_and_phrases_are_counted_apart(monkeypatch):
    monkeypatch.setattr(phrase_mining, "BLOCK_BYTES", 500)
    monkeypatch.setattr(phrase_mining, "VALUES", np.arange(256, dtype=np.uint64) // 16 + 1)
    monkeypatch.setattr(phrase_mining, "WORD_BASE", 1)  # the order of words no longer matters
    block = phrase_mining.Block(b"ab ac ad ab bbbbbbbbbbbb bbbbbbbbbbbc ab", "en")
    assert block.word_ids().tolist() == [0, 1, 2, 0, 4, 5, 0]
    batch = pd.DataFrame([(text or "", lang or "") for _, text, lang, *_ in texts()], columns=["text", "lang"])
    found, plain = Counter(), Counter()
    for rows in phrase_mining.spelled_phrases(iter([batch]), b"\xff" * 2 ** (phrase_mining.FILTER_BITS - 3)):
        for lang, size, phrase, n in rows.itertuples(index=False):
            found[lang, phrase] += n if size else 0
    for text, lang in batch.itertuples(index=False):
        for piece in re.split("[.,;:!?\n-\r]", text.translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            plain.update((lang, " ".join(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    assert +found == plain


def test_an_empty_table_has_no_phrases(spark):
    assert phrase_mining.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_many_phrases_leave_a_task_in_few_rows():
    counts = pd.DataFrame([("en", 2, f"a b{i}", i) for i in range(5000)] + [("en", 0, "", 7)], columns=["lang", "size", "phrase", "count"])
    (rows,) = phrase_mining.listed(iter([counts]), 10)
    assert len(rows) == 10
    twice = pd.concat([rows, rows])
    added = pd.concat([phrase_mining.added_up(group, 9000) for _, group in twice.groupby("group")])
    assert sorted(map(tuple, added.itertuples(index=False))) == [("en", 0, "", 14)] + sorted(("en", 2, f"a b{i}", 2 * i) for i in range(4500, 5000))
