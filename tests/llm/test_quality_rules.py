"""Text statistics against plain counting, and verdicts on invented clean and junk documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from auditlake.llm.quality_rules import keep_good, quality_verdicts

SCHEMA = "doc_id long, text string, lang string, source string, g string, x0 int"


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice = {g for g, n in Counter(grams).items() if n > 1}
    covered = {i + j for i, g in enumerate(grams) if g in twice for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def clean(rng):
    return " ".join(rng.choice(["word", "texts", "a", "longer", "über", "simple"]) + rng.choice("abcdefgh") for _ in range(rng.randint(30, 400))) + "."


def test_statistics_equal_plain_counting(spark):
    rng = random.Random(3)
    texts = [None, "", " \x0b\f ", " ", "x" * 200_000, "a " * 8, "a " * 9, "one\ntwo\none\n \n \none", "é#* <b>|&$%\r\n" * 3]
    for _ in range(60):
        texts.append("".join(rng.choice(["a ", "b ", "c\n", "dé\t", "#", "  "]) for _ in range(rng.randint(0, 120))))
    texts += ["p q r s t u v w x y " * 3 + clean(rng) + " p q r s t u v w x"]
    got = quality_verdicts(spark.createDataFrame([(i, t, None, "s", "x", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(got) == len(texts)
    for r in got:
        want = counted(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(texts[r.doc_id])[:80]
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert r.kept == (not r.base_failed)  # too few documents to estimate what is usual


def test_outliers_go_and_clean_documents_stay(spark):
    rng = random.Random(4)
    rows = [(i, clean(rng), ["en", None][i % 2], "hot" if i % 3 else f"s{i % 50}", "", i) for i in range(1200)]
    junk = [(5000 + i, " ".join(w + "###" for w in clean(rng).split()), "en", "hot", "", i) for i in range(50)]  # less than a quarter of their group
    junk += [(6000 + i, "".join(rng.choice("abcdef ") * rng.randint(9, 30) + " " for _ in range(40)), "en", "hot", "", 0) for i in range(30)]
    docs = spark.createDataFrame(rows + junk + rows[:1], SCHEMA)
    left = [r.doc_id for r in keep_good(docs).select("doc_id").collect()]
    assert len([i for i in left if i < 5000]) >= 1195
    assert not [i for i in left if i >= 5000]
    assert left.count(0) == 2


def test_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).collect() == []
