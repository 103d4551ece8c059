"""Manifests and proofs against a plain recomputation of the tree. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter

import pytest

from homerange.llm import merkle_manifest as manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, subroot string, hash string, up long"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    values = (None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text))
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """Top node, and for each leaf its runs with its place in them."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places, strict=True):
            path.append((nodes[at // 3 * 3 :][:3], at % 3))
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        places = [at // 3 for at in places]
    return nodes[0], paths


def expected(rows: list[tuple], received: dict) -> list[tuple]:
    order = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in order]
    trees = [tree([leaf(r) for r in group]) for group in groups]
    root, above = tree([top for top, _ in trees])
    found = []
    for group, (top, paths), upper in zip(groups, trees, above, strict=True):
        for row, path in zip(group, paths, strict=True):
            beside, folded = [], received.get(row[0])
            for run, at in path + upper:
                beside += run[:at] + run[at + 1 :]
                folded = folded and digest(*run[:at], folded, *run[at + 1 :])
            found.append((row[0], leaf(row), top, root, digest(*beside), folded, folded == root))
    return found


def documents(count: int) -> list[tuple]:
    sources = ["é", "z", None, "a", "b", "lone", ""]
    rows = [(7 * i % 1000, f"text\n{i}" if i % 5 else None, "en" if i % 3 else None, sources[0 if i % 3 else i % 5], i, "x", "y", 1) for i in range(count)]
    return rows + [(2000, "Ünï\n", None, "lone", None, "x", "y", 1), (None, "", "en", "", 0, "x", "y", 1)]


@pytest.mark.parametrize("rows", [documents(200), documents(0)[:1], documents(9) + documents(9)[:2]], ids=["many", "one", "repeated"])
def test_proofs_match_a_plain_tree(spark, scratch_dir, rows):
    path = f"{scratch_dir}/{uuid.uuid4()}"
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    changed = [(r[0], r[1] and r[1].replace("\n", "") if (r[0] or 0) % 2 else r[1], *r[2:]) for r in rows if r[0] != 14]
    manifest.write_manifest(frame, path)
    got = manifest.verify_documents(spark, path, spark.createDataFrame(changed, SCHEMA)).collect()
    received = {}
    for row in changed:
        received[row[0]] = min(leaf(row), received.get(row[0], "g"))
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows, received), key=key)
    assert {r.verified for r in got if r.doc_id == 2000} == {True}


def test_only_the_wide_levels_are_shuffled(spark, scratch_dir, monkeypatch):
    path, frame = f"{scratch_dir}/{uuid.uuid4()}", spark.createDataFrame(documents(200), SCHEMA)
    manifest.write_manifest(frame, path)
    runs = spark.read.schema(manifest.RUNS_SCHEMA).parquet(f"{path}/runs")
    wide = runs.where(runs["id"] < manifest.first_sent_run(runs, 60)).select("id").collect()
    assert {r.id >> 56 for r in wide} == {1}
    whole = sorted(map(str, manifest.verify_documents(spark, path, frame).collect()))
    for most in (60, 0):
        monkeypatch.setattr(manifest, "SENT_RUNS", most)
        assert sorted(map(str, manifest.verify_documents(spark, path, frame).collect())) == whole


def test_documents_of_a_block_share_one_climb(spark, scratch_dir, monkeypatch):
    path, rows, starts = f"{scratch_dir}/{uuid.uuid4()}", documents(700), []
    frame, climb = spark.createDataFrame(rows, SCHEMA), manifest.climb_to_root
    manifest.write_manifest(frame, path)
    monkeypatch.setattr(manifest, "climb_to_root", lambda start, runs: starts.append(start.count()) or climb(start, runs))
    got = manifest.verify_documents(spark, path, frame).collect()
    sizes = Counter(r[3] for r in rows)
    assert starts == [sum(-(-size // 81) for size in sizes.values())]
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows, {r[0]: leaf(r) for r in rows}), key=key)


def test_an_empty_table_has_no_leaves(spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4()}"
    frame = spark.createDataFrame([], SCHEMA)
    manifest.write_manifest(frame, path)
    assert manifest.verify_documents(spark, path, frame).count() == 0
