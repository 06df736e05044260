"""Removed bytes against a dictionary of all strings of the least length."""

from __future__ import annotations

import random

import numpy as np
import pytest

from auditlake.llm import repeated_bytes, shared_marks
from auditlake.llm.repeated_bytes import suffix_groups, without_repeated_bytes


def looked_up(rows, least=50):
    first = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        if doc_id is not None:
            for i in range(len(raw) - least + 1):
                s = raw[i:i + least]
                first[s] = min(first.get(s, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - least + 1 if doc_id is not None else 0):
            if first[raw[i:i + least]] < doc_id:
                gone[i:i + least] = b"\1" * least
        spans = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        out.append((doc_id, len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    return sorted(out, key=repr)


def invented(rng, n):
    """Texts of a few words, with passages, copies and runs of one character in common."""
    words = ["alpha", "béta", "g", "delta ", "日本", "0", "\n", "epsilon"]
    text = lambda k: " ".join(rng.choice(words) for _ in range(k))
    passages = [text(rng.randint(5, 60)) for _ in range(8)] + ["x" * 200, "ab" * 90, text(400)]
    texts = [None, "", "short", "x" * 49, "x" * 50, "x" * 51, "x" * 500, "y" * 50]
    while len(texts) < n:
        texts.append("".join(text(rng.randint(0, 15)) + rng.choice(["", rng.choice(passages)]) for _ in range(rng.randint(1, 5))))
        if rng.random() < 0.2:
            texts.append(rng.choice(texts))
    return texts


@pytest.mark.parametrize("hot", [1000, 2])
def test_removed_bytes_equal_a_lookup_of_all_strings(spark, monkeypatch, hot):
    monkeypatch.setattr(shared_marks, "HOT_BATCHES", hot)
    monkeypatch.setattr(repeated_bytes, "TASK_BYTES", 20_000)
    monkeypatch.setattr(repeated_bytes, "BUCKET_SUFFIXES", 700)
    rng = random.Random(hot)
    texts = invented(rng, 400)
    ids = rng.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts)) + [(ids[20], texts[30]), (ids[40], texts[40]), (None, texts[50]), (None, None)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, kept string, piece int").repartition(7)
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_bytes(docs).collect()), key=repr)
    assert got == looked_up(rows)
    assert sum(r[2] > 0 for r in got) > 100


def test_a_very_long_text_and_empty_tables(spark):
    rng = random.Random(1)
    long = " ".join(str(rng.random()) for _ in range(120_000))
    docs = spark.createDataFrame([(1, long[1_000_000:1_000_100]), (2, long), (3, long), (4, long[5:70] + "z" * 70)], "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in without_repeated_bytes(docs).collect()}
    assert got == {1: (0, 0), 2: (100, 1), 3: (len(long), 1), 4: (65, 1)}
    assert without_repeated_bytes(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="least"):
        without_repeated_bytes(docs, 20)


def test_suffix_groups_are_those_of_equal_strings():
    rng = np.random.default_rng(2)
    text = rng.choice(np.frombuffer(b"ab", np.uint8), 4000)
    text[1000:1300], text[2500:2800], text[3300:3700] = text[:300], text[20:320], ord("a")
    starts = np.sort(rng.choice(3960, 3000, replace=False))
    groups = set()
    for places, begins in suffix_groups(text, starts, 40):
        groups |= {tuple(sorted(starts[x].tolist())) for x in np.split(places, begins[1:])}
    want = {}
    for s in starts.tolist():
        want.setdefault(text[s:s + 40].tobytes(), []).append(s)
    assert {g for g in groups if len(g) > 1} == {tuple(g) for g in want.values() if len(g) > 1}


def test_the_table_of_shared_hashes_grows_with_the_texts(spark):
    # Made-up hashes: the first ones are those of all texts, the others of one text each.
    hashes = np.random.default_rng(5).integers(0, 1 << 63, 4000, dtype=np.uint64) * np.uint64(2)

    def marks_of(column):
        for i, text in enumerate(column.to_pylist()):
            own = np.concatenate((hashes[:1000], hashes[1000 * (1 + int(text)):1000 * (2 + int(text))]))
            yield own, np.full(len(own), i)

    texts = spark.createDataFrame([(str(i),) for i in range(3)], "text string").coalesce(1)
    for size in (1 << 20, 1 << 33):
        shared, hot = shared_marks.shared_marks(texts, marks_of, size)
        assert 8 * shared.size >= size / 16 and not hot.any()
        passed = shared_marks.in_table(shared, hashes)
        assert passed[:1000].all() and passed[1000:].sum() < 10
