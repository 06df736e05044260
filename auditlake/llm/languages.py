"""The language of web pages, from the text and from what surrounds it.

Bayes' rule joins four kinds of evidence: the likelihood of the visible text, the
language that the markup declares, and the usual languages of the page's host and
address suffix. How far a declaration can be trusted and what a host usually
writes are estimated from all pages, by what their texts alone say.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.common import read_table, saved
from auditlake.llm.words import mix

MOST_TEXTS = 20_000  # documents of known language to learn from: those with the smallest hash of their id
BITS = 15
MOST_GRAMS = 60  # letter groups that a text counts for at most; more of them are no independent evidence
HOST_WEIGHT, SUFFIX_WEIGHT = 10.0, 50.0  # pages that the next broader group counts for
HIDDEN = re.compile(rb"<(?:(script|style)\b|!--)?|&[a-z#0-9]+;", re.I)  # begins of what a page doesn't show
ENDS = {b"script": re.compile(rb"</script\s*>", re.I), b"style": re.compile(rb"</style\s*>", re.I), b"<!--": re.compile(b"-->"), b"<": re.compile(b">")}


def visible(html: bytes) -> bytes:
    """A page without tags, scripts, styles, comments and character references, each replaced by a space.

    Goes once from tag to tag. An end that is missing is looked for once, and its begin then counts as an ordinary tag.
    """
    out, at, missing = [], 0, set()
    while begin := HIDDEN.search(html, at):
        out.append(html[at:begin.start()])
        end = begin if begin[0].startswith(b"&") else None
        for kind in ((begin[1] or begin[0]).lower(), b"<"):
            if end is None and kind not in missing:
                end = ENDS[kind].search(html, begin.start() + 1 if kind == b"<" else begin.end())
                if end is None:
                    missing.add(kind)
        out.append(b" " if end else b"<")
        at = end.end() if end else begin.start() + 1
    return b"".join((*out, html[at:]))


def gram_counts(text: bytes) -> np.ndarray:
    """How often each hashed group of four bytes occurs in a text, in lower case."""
    b = np.frombuffer(text.lower(), dtype=np.uint8).astype(np.uint64)
    if len(b) < 4:
        return np.zeros(1 << BITS, dtype=np.int64)
    codes = b[:-3] | b[1:-2] << np.uint64(8) | b[2:-1] << np.uint64(16) | b[3:] << np.uint64(24)
    return np.bincount((mix(codes) >> np.uint64(64 - BITS)).astype(np.int64), minlength=1 << BITS)


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``docs(doc_id, text, lang)`` and the log probability of each letter group in them."""
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                totals[lang] = totals.get(lang, 0) + gram_counts(text.encode())
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], names=["lang", "counts"])

    known = docs.where("lang is not null and text is not null")
    last = known.select(F.xxhash64("doc_id").alias("h")).orderBy("h").limit(MOST_TEXTS).agg(F.max("h")).first()[0]
    sample = known.where(F.xxhash64("doc_id") <= last).select("lang", "text") if last is not None else known.select("lang", "text")
    totals: dict[str, np.ndarray] = {}
    for row in sample.coalesce(64).mapInArrow(count, "lang string, counts binary").toLocalIterator():
        totals[row.lang] = totals.get(row.lang, 0) + np.frombuffer(row.counts, dtype=np.int64)
    names = sorted(totals)
    return names, np.array([np.log((totals[n] + 0.5) / (totals[n].sum() + 0.5 * (1 << BITS))) for n in names])


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``(page_id, language, probability, text_language, declared, host)`` for each row of ``pages(page_id, url, html)``.

    The text model is learnt from ``docs``. A page does not count among the pages of its own host. Pages without text,
    declaration or address are judged by the remaining evidence. Without any document of known
    language, ``language`` is null.
    """
    names, model = learn(docs)
    if not names:
        nothing = F.lit(None).cast("string")
        return pages.select("page_id", nothing.alias("language"), F.lit(None).cast("double").alias("probability"), nothing.alias("text_language"), nothing.alias("declared"), nothing.alias("host"))
    table = pages.sparkSession.sparkContext.broadcast(model.T.copy())

    def read(batches):
        for batch in batches:
            out = []
            for html in batch.column(4).to_pylist():
                counts = gram_counts(b" ".join(visible((html or "").encode()).split()))
                used = np.flatnonzero(counts)
                total = counts.sum()
                x = counts[used] @ table.value[used] * (min(total, MOST_GRAMS) / max(total, 1))
                out.append(np.exp(x - x.max()) / np.exp(x - x.max()).sum())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(out, pa.list_(pa.float64()))], names=["page_id", "host", "suffix", "declared", "p"])

    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    seen = saved(pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"), declared.alias("declared"), "html")
                 .mapInArrow(read, "page_id long, host string, suffix string, declared string, p array<double>"), "page-texts")

    every = range(len(names))

    def grouped(key: str, name: str) -> DataFrame:
        return saved(seen.groupBy(key).agg(F.array(*(F.sum(F.col("p")[i]) for i in every)).alias(name)), f"languages-{key}")

    whole = seen.agg(*(F.sum(F.col("p")[i]) for i in every)).first()
    share = [((whole[i] or 0) + 1) / (sum(x or 0 for x in whole) + len(names)) for i in every]
    joined = seen.join(grouped("host", "by_host"), "host").join(grouped("suffix", "by_suffix"), "suffix").join(grouped("declared", "by_declared"), "declared")

    def size(c: str) -> Column:
        return F.aggregate(c, F.lit(0.0), lambda a, x: a + x)

    def evidence(i: int) -> Column:
        own = F.col("p")[i]
        suffix = (F.greatest(F.col("by_suffix")[i] - own, F.lit(0.0)) + SUFFIX_WEIGHT * share[i]) / (size("by_suffix") - 1 + SUFFIX_WEIGHT)
        prior = (F.greatest(F.col("by_host")[i] - own, F.lit(0.0)) + HOST_WEIGHT * suffix) / (size("by_host") - 1 + HOST_WEIGHT)
        # How much likelier this declaration is on pages of the language than on others.
        trust = (F.greatest(F.col("by_declared")[i] - own, F.lit(0.0)) + share[i]) / ((whole[i] or 0) + 1)
        return F.log(own + 1e-12) + F.log(prior) + F.when(F.col("declared") != "", F.log(trust)).otherwise(0.0)

    def best(values: Column) -> Column:
        return F.element_at(F.array(*map(F.lit, names)), F.array_position(values, F.array_max(values)).cast("int"))

    judged = joined.select("page_id", "host", "declared", "p", F.array(*map(evidence, every)).alias("e")).withColumn("top", F.array_max("e"))
    return judged.select("page_id", best(F.col("e")).alias("language"),
                         (1 / F.aggregate("e", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))).alias("probability"),
                         best(F.col("p")).alias("text_language"), "declared", "host")


def web_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page."""
    return page_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))
