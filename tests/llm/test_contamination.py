"""Contamination against a direct search for every window."""

from __future__ import annotations

import hashlib
import random
import re

from auditlake.llm.contamination import contamination, without_contaminated


def words(text):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def searched(text, items):
    doc, hit, found = words(text), set(), set()
    for item, own in items:
        w = words(own)
        n = min(13, len(w))
        for s in range(len(w) - n + 1 if w else 0):
            for i in range(len(doc) - n + 1):
                if doc[i:i + n] == w[s:s + n]:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    joined = ",".join(sorted(found))
    return (len(doc), len(hit), len(found), hashlib.sha256(joined.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(doc))


def test_hits_equal_a_direct_search(spark):
    rng = random.Random(7)
    word = lambda: rng.choice(["a", "B", "cé", "É", "d1", "long"]) + rng.choice("abcdefgh")
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 3, 5, 12, 13, 14, 40])))) for i in range(30)]
    items += [(3, None), (90, "..."), (91, items[5][1]), (92, ""), (None, " ".join(word() for _ in range(20)))]
    texts = [None, "", "!!", "É-é"]
    for _ in range(60):
        parts = [word() for _ in range(rng.randint(0, 200))]
        for _ in range(rng.randint(0, 3)):
            piece = (rng.choice(items)[1] or "").split()
            at = rng.randrange(len(parts) + 1)
            parts[at:at] = piece[rng.randint(0, 1):]
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts).upper() if rng.random() < 0.1 else " ".join(parts))
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, key int, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    known = [x for x in items if x[0] is not None]
    got = contamination(docs, bench).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        want = searched(texts[r.doc_id], known)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == want
    kept = {r.doc_id for r in without_contaminated(docs, bench).collect()}
    assert kept == {r.doc_id for r in got if not r.contaminated}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [r.n_hit for r in contamination(docs, bench.limit(0)).collect()] == [0]
    assert contamination(docs.limit(0), bench).collect() == []
