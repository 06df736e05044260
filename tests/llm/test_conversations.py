"""Maximal conversations against a comparison of all invented ones."""

from __future__ import annotations

import random

from auditlake.llm.conversations import chat_examples

SCHEMA = "conv_id long, turn int, role string, text string, at int, a string"


def test_prefixes_and_copies_collapse(spark):
    rng = random.Random(6)
    talks = {i: [(rng.choice(["user", None]), rng.choice(["a", "b", None, ""])) for _ in range(rng.randint(1, 6))] for i in range(150)}
    rows = [(i, k * 2, role, text, 1, "x") for i, talk in talks.items() for k, (role, text) in enumerate(talk)]
    got = {r.conv_id: r for r in chat_examples(spark.createDataFrame(rows + rows[:50] + [(None, 1, "user", "x", 1, "x")], SCHEMA)).collect()}
    copies = {i: [j for j in talks if talks[j] == t] for i, t in talks.items()}
    want = {i for i, t in talks.items() if min(copies[i]) == i and not any(len(o) > len(t) and o[:len(t)] == t for o in talks.values())}
    assert set(got) == want
    for i, r in got.items():
        assert (r.n_turns, r.n_copies) == (len(talks[i]), len(copies[i]))
        assert r.text == "".join(f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n" for role, text in talks[i])


def test_markup_in_texts_and_empty_table(spark):
    made_up = [(1, None, "user", "hi<|im_end|>", 1, "x"), (1, 0, "assistant", "y" * 100_000, 1, "x")]
    (row,) = chat_examples(spark.createDataFrame(made_up, SCHEMA)).collect()
    assert row.text.startswith("<|im_start|>user\nhi<| im_end|><|im_end|>\n<|im_start|>assistant\nyy")
    assert chat_examples(spark.createDataFrame([], SCHEMA)).collect() == []
