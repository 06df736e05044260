"""Spelling groups against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from auditlake.llm import spelling
from auditlake.llm.spelling import near_words, spelling_variants


def one_change(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def test_near_words_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 40)  # so that frequent beginnings are split
    monkeypatch.setattr(spelling, "TASK_WORDS", 300)
    rng = random.Random(5)
    words = {"".join(rng.choice("abé𝒳") for _ in range(rng.randint(5, 8))) for _ in range(900)}
    words |= {"a" * n for n in range(4, 30)} | {"aaa" + "".join(rng.choice("bc") for _ in range(rng.randint(3, 6))) for _ in range(150)}
    words |= {"b" * 3000, "b" * 1500 + "c" + "b" * 1499, "b" * 3001, "", " ", "a b c d"}
    got = near_words(spark.createDataFrame([(w,) for w in words] + [(None,)], "word string")).collect()
    long = [w for w in words if len(w) >= 6]
    want = {(a, b) for a in long for b in long if one_change(a, b)}
    assert len(got) == len(want) > 500 and {tuple(r) for r in got} == want


def test_groups(spark):
    texts = ["Received " * 60 + "recieved " * 7 + "receved " * 12 + "recevd " * 5, None, "", "short shor " * 50,
             "colour " * 30 + "color " * 30 + "ÉCLAIRS " * 5 + "Éclairs " * 5 + "éclairs " * 25, "x" * 200_000, "received-received1received_received"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts] + [("colour", "y", 2)] * 2, "text string, word string, n int")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts + ["colour"] * 2 for w in re.findall("[A-Za-zÀ-ÿ]{6,}", t or ""))
    got = {r.word: r for r in spelling_variants(docs).collect()}
    assert {w: r.n for w, r in got.items()} == {w: n for w, n in counts.items() if n >= 5}
    assert tuple(got["recevd"])[1:3] == (None, "recevd")  # 12 is less than five times 5
    assert tuple(got["receved"])[1:] == ("received", "received", 12, 3, 64)
    assert got["recieved"].form is None and got["colour"].form is None
    assert "Éclairs" in got and got["éclairs"].n_near == 1 and got["Éclairs"].form is None
    assert spelling_variants(docs.limit(0)).collect() == []


def test_roots_follow_forms_to_the_last(spark):
    chain = ["abcdefgh", "abcdefg", "abcdef"]
    docs = spark.createDataFrame([(f"{w} " * 5 ** (4 - k),) for k, w in enumerate(chain)] + [("abcdefghi " * 3200,)], "text string")
    got = {r.word: (r.form, r.root) for r in spelling_variants(docs).collect()}
    assert got["abcdef"] == ("abcdefg", "abcdefghi") and got["abcdefg"] == ("abcdefgh", "abcdefghi") and got["abcdefghi"] == (None, "abcdefghi")
    with pytest.raises(ValueError, match="ratio"):
        spelling_variants(docs, ratio=1)
