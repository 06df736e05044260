"""Languages of pages built from documents of known language."""

from __future__ import annotations

import random
import re
import time

import os

from pyspark.sql import functions as F

from auditlake.llm.languages import visible, page_languages


def test_accuracy_on_pages_made_from_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).where("length(text) > 60")
    known = docs.where("doc_id % 2 = 0")
    made = docs.where("doc_id % 2 = 1").select(
        F.col("doc_id").alias("page_id"), F.concat(F.lit("http://"), F.col("lang"), F.lit("."), F.col("source"), F.lit(".example/x")).alias("url"),
        F.concat(F.lit("<html><style>p{}</style><body><p>"), F.substring("text", 1, 300), F.lit("</p>")).alias("html"), "lang")
    rows = page_languages(made, known).join(made.select("page_id", "lang"), "page_id").collect()
    assert len(rows) == made.count()
    assert sum(r.language == r.lang for r in rows) > 0.97 * len(rows)


def test_surroundings_decide_without_text(spark):
    docs = spark.createDataFrame([(i, t, l, 1) for i, (t, l) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 9)], "doc_id long, text string, lang string, p int")
    page = lambda i, t, host, lang="": (i, f"https://{host}/{i}", f"<html lang={lang}><p>{t}" if lang else t, 1)
    pages = [page(i, "der Hund und die Katze", "a.example", "de") for i in range(20)] + [page(100 + i, "the dog and the cat", "b.example", "en") for i in range(20)]
    pages += [page(200, "", "a.example"), page(201, "", "b.example"), page(202, "", "c.example", "de"), (203, None, None, 1), (None, None, None, None)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string, host int")
    got = {r.page_id: r for r in page_languages(pages, docs).collect()}
    assert len(got) == 45 and [got[i].language for i in (5, 105, 200, 201, 202)] == ["de", "en", "de", "en", "de"]
    assert all(0 < r.probability <= 1 for r in got.values())
    assert page_languages(pages.limit(0), docs).collect() == []
    assert {r.language for r in page_languages(pages, docs.limit(0)).collect()} == {None}


def test_visible_text_equals_a_pattern_and_takes_unclosed_tags(spark):
    """Pages made up of pieces of markup, closed or not."""
    pattern = re.compile(rb"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[a-z#0-9]+;", re.S | re.I)
    rng = random.Random(3)
    pieces = [b"<script ", b"<SCRIPT>", b"</script >", b"<style>", b"</style>", b"<!--", b"-->", b"<", b">", b"<p>", b"&amp;", b"&x ", b"text ", b"\n", b"scripts"]
    for _ in range(3000):
        page = b"".join(rng.choices(pieces, k=rng.randint(0, 12)))
        assert visible(page) == pattern.sub(b" ", page), page
    began = time.monotonic()
    for piece in (b"<script ", b"<style>", b"<!--", b"<"):
        visible(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - began < 20
