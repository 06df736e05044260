"""Packing by its laws: every id once, in order, in gapless and nearly full sequences."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from auditlake.llm.packing import default_tokenizer, encoder, pack


def test_encoder_gives_the_ids_of_the_tokenizers_library():
    rng = random.Random(8)
    slow, fast = Tokenizer.from_file(default_tokenizer()), encoder(open(default_tokenizer(), encoding="utf-8").read())
    pieces = ["don't", " we'LL", "é", "ß ", " ", "　", "\n\n ", "  ", "12", "٣", "漢字", "🙂", "<|endoftext|>", "á", "\x00", "\x7f", "​", "x" * 700, "...", "\r\n", "\x85", "\x1c"]
    texts = ["", *("".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(2000))]
    texts += ["a" + gap * 1_000_000 + "b c" for gap in (" ", "\n", "\u3000")]  # one more than the faster encoder can take
    for text in texts:
        assert fast(text) == slow.encode(text, add_special_tokens=False).ids, repr(text[:100])


def test_every_id_is_packed_once(spark):
    rng = random.Random(9)
    topics = [[f"{t}{rng.choice('abcd')}{i}" for i in range(50)] for t in ("soil", "tax", "ship")]
    texts = [None, "", "word " * 9000] + [" ".join(rng.choices(rng.choice(topics), k=rng.randint(1, 900))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)], "doc_id long, text string, near int").repartition(3)
    rows = pack(docs, default_tokenizer(), with_ids=True).collect()
    slow, parts, sequences = Tokenizer.from_file(default_tokenizer()), defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length > 0 and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        parts[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert len(parts) == len(texts) + 1
    for i, text in enumerate(texts):
        own = sorted(parts[i], key=lambda r: r.start)
        assert [x for r in own for x in r.ids] == [*slow.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert {r.doc_tokens for r in own} == {sum(r.length for r in own)}
    sizes = []
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        sizes.append(sum(r.length for r in own))
    assert max(sizes) == 2048 and sum(s < 2048 for s in sizes) <= 1
    topic = lambda r: (texts[r.doc_id] or "")[:3] if r.doc_id is not None else ""
    mixed = [len({topic(r) for r in own if r.length > 50}) for own in sequences.values()]
    assert np.mean(mixed) < 1.3  # neighbours are on the seed's subject


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).collect() == []
