"""Examples against plain slicing of Python strings, and exact round trips."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from auditlake.llm.fill_in_middle import BLOCK, fill_in_middle, restored

UNITS = {"characters": "(?s).", "words": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"}


def sliced(doc_id, text, units):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    found = re.findall(UNITS[units], text)
    n = len(found)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (found[:a], found[a:b], found[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("units", UNITS)
def test_examples_equal_sliced_strings(spark, units):
    odd = [None, "", " ", "a", "é", "𝒳y z", "  a  b\n", "has <S> inside", "<<P", "a\x00b \x1f c", "<S", "x" * BLOCK, "é" * BLOCK + " end",
           "word " * 5 * BLOCK, " " * 3 * BLOCK + "x", "日本語 テキスト\t" * 3000]
    rows = [(i, t, "x", i) for i, t in enumerate(odd * 12)] + [(None, "no id", "x", 0), (3, "a", "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int").repartition(3)
    made = fill_in_middle(docs, units=units).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    want = sorted((repr((i, *sliced(i, t, units))) for i, t, *_ in rows))
    assert sorted(repr((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output)) for r in made) == want
    texts = {i: t or "" for i, t, *_ in rows}
    assert all(r.back == texts[r.doc_id] for r in made)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_other_markers_and_empty_tables(spark):
    docs = spark.createDataFrame([(str(i), "some text here") for i in range(50)], "doc_id string, text string")
    marks = ("[pre]", "[suf]", "[mid]")
    made = fill_in_middle(docs, percent=100, markers=marks).select("output", restored(F.col("output"), F.col("form"), marks).alias("back")).collect()
    assert all(r.back == "some text here" and "[mid]" in r.output for r in made)
    assert fill_in_middle(docs.limit(0)).collect() == []
    for bad in (("a", "a", "b"), ("", "a", "b"), ("aba", "c", "d")):
        with pytest.raises(ValueError, match="markers"):
            fill_in_middle(docs, markers=bad)
