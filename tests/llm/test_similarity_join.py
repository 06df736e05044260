"""Near-duplicate groups against a comparison of every pair."""

from __future__ import annotations

import random
import re

import pytest

from auditlake.llm.similarity_join import _mostly_shared, similar_documents, without_near_copies


def shingles(text, k=3):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(w[i:i + k]) for i in range(max(len(w) - k + 1, 1))} if w else set()


def brute_force(rows, percent=90, words=3):
    sets, parent = {i: shingles(t, words) for i, t in rows}, {i: i for i, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_rows(seed=1):
    """Invented texts: groups of edited copies of different strength, shared passages, short and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "One  two", "É é", "é É", "a b c", "a b c", "\x1c a", "x" * 100_000]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 400))]
        for _ in range(rng.randint(1, 40)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.3:
                copy += passage[:rng.randint(5, 60)]
            texts.append(rng.choice([" ", "\n"]).join(copy))
    for _ in range(60):
        texts.append(" ".join(passage + [word() for _ in range(rng.randint(0, 12))]))
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_up_rows()
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert len(got) == len(rows)


@pytest.mark.parametrize(("percent", "words"), [(80, 5), (60, 2)])
def test_lower_thresholds(spark, percent, words):
    rows = made_up_rows(seed=percent)
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), percent, words).collect()
    want = brute_force(rows, percent, words)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want != brute_force(rows, 90, words)


def test_copies_with_a_few_changed_words_are_dropped(spark):
    """Made-up texts: of 100 words, one in the middle and one near the end differ."""
    text = [f"w{i}" for i in range(100)]
    copy = [*text[:50], "other", *text[51:90], "words", *text[91:]]
    docs = spark.createDataFrame([(4, " ".join(copy)), (2, " ".join(text)), (3, "something else")], "doc_id long, text string")
    assert len({r.component_id for r in similar_documents(docs).collect()}) == 3
    assert {r.doc_id for r in without_near_copies(docs).collect()} == {2, 3}


def test_empty_table_null_ids_and_clashing_columns(spark):
    schema = "doc_id long, text string, id long, token string, n int"
    assert similar_documents(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d", 1, "x", 1), (2, "a b c d", None, None, None), (2, "a b c d", 1, "y", 2), (3, "A b c d", 0, "", 0)]
    got = similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (2, 2), (2, 2), (3, 2)]


def test_a_large_group_of_copies_that_are_barely_linked(spark):
    """Made-up copies of one text, each edited about as much as the threshold allows between two of them."""
    rng = random.Random(4)
    base = [f"w{rng.randrange(5000)}" for _ in range(300)]
    rows = []
    for i in range(120):
        copy = list(base)
        for _ in range(rng.randint(1, 5)):
            copy[rng.randrange(len(copy))] = f"e{rng.randrange(60)}"
        if i % 3 == 0:
            copy[100:104] = ["another", "common", "edit", "here"]
        rows.append((i, " ".join(copy)))
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    want = brute_force(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert 1 < len({component for _, component in want.values()}) < 100


def test_texts_with_only_a_passage_in_common_are_not_compared(spark):
    """Made-up texts: 30 with one common half, and two copies that differ in a word."""
    half = [f"h{i}" for i in range(60)]
    rows = [(i, " ".join(half + [f"t{i}-{j}" for j in range(60)])) for i in range(30)]
    copy = [f"c{i}" for i in range(100)]
    rows += [(100, " ".join(copy)), (101, " ".join([*copy[:50], "other", *copy[51:]]))]
    texts = spark.createDataFrame(rows, "id long, text string")
    assert {r.id for r in _mostly_shared(texts, 5, 80).collect()} == {100, 101}
