"""Groups the spelling variants of a vocabulary: words one insertion, deletion or replacement apart.

Of two such words, either the first or the second half of one is found unchanged in the
other. So a word is searched twice: its first half is matched exactly and the search
goes on over the second half with one error, and the same for the reversed word. Both
searches run on an FM-index (sorted suffixes of the words, with delimiters between them), in
which each further character narrows an interval of suffix ranks.

Halves have at least three characters, so words that begin (or end) alike in three
characters meet in one task, which builds the index of its words. Beginnings with very many words
are indexed in several blocks, and their words are searched in each.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.common import saved

WORD = "[A-Za-zÀ-ÿ]"
LEAST_CHARS = 6  # two halves of three characters
SHARED_CHARS = 3
BLOCK_WORDS = 100_000  # of one beginning in one index
TASK_WORDS = 50_000
CHUNK_CELLS = 1 << 20  # characters of the words searched at a time


class SuffixIndex:
    """An FM-index over distinct words, searched from their first characters on."""

    def __init__(self, words: list[str]):
        self.words = words
        text = np.frombuffer(("\0" + "\0".join(w[::-1] for w in words) + "\0").encode("utf-32-le"), dtype=np.uint32)
        self.alphabet, codes = np.unique(text, return_inverse=True)  # the delimiter is code 0
        codes = np.append(codes + 1, 0).astype(np.int64)  # and an end mark comes before it
        self.n = n = len(codes)
        ranks, length = codes, 1
        while True:  # suffixes in order of ever longer beginnings
            keys = ranks * (n + 1)
            keys[:n - length] += ranks[length:] + 1
            order = np.argsort(keys, kind="stable")
            ranks = np.empty(n, dtype=np.int64)
            ranks[order] = np.concatenate(([0], np.cumsum(np.diff(keys[order]) != 0)))
            if ranks[order[-1]] == n - 1:
                break
            length *= 2
        self.word_of = np.cumsum(codes == 1)[order]  # of a delimiter's rank: the word after it, from 1
        before = codes[order - 1]
        self.steps = np.sort(before * (n + 1) + np.arange(n))

    def narrowed(self, code, low, high):
        """The ranks of suffixes that have ``code`` before those of ``[low, high)``."""
        return np.searchsorted(self.steps, code * (self.n + 1) + low), np.searchsorted(self.steps, code * (self.n + 1) + high)

    def near(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(query, word)`` of places in both lists: words one error from a query, the error after its first ``exact`` characters.

        Of equal characters in a row, the last counts as the one that is missing or too much.
        """
        sizes = np.array([len(q) for q in queries])
        text = np.frombuffer("".join(queries).encode("utf-32-le"), dtype=np.uint32)
        own = np.searchsorted(self.alphabet, text)
        own = np.where(self.alphabet[np.minimum(own, len(self.alphabet) - 1)] == text, own + 1, -1)
        codes = np.full((len(queries), sizes.max() + 2), -1)  # -1 stands for characters that no word has
        codes[np.repeat(np.arange(len(queries)), sizes), np.concatenate([np.arange(s) for s in sizes])] = own
        codes[np.arange(len(queries)), sizes] = 1  # the delimiter ends each word
        row, (low, high) = np.arange(len(queries)), self.narrowed(np.ones(len(queries), np.int64), 0, np.full(len(queries), self.n))
        letters, branches = np.arange(2, len(self.alphabet) + 1), []
        for at in range(sizes.max() + 1):
            now = codes[row, at]
            erring = np.flatnonzero(at >= exact[row])
            if len(erring):
                r, a, b, c = row[erring], low[erring], high[erring], now[erring]
                gone = np.flatnonzero((at < sizes[r]) & (codes[r, at + 1] != c))
                branches.append((r[gone], a[gone], b[gone], np.full(len(gone), at + 1)))
                x, y = self.narrowed(letters, a[:, None], b[:, None])
                i, j = np.nonzero((x < y) & (letters != c[:, None]))
                for moved in (0, 1):  # another character comes in, or takes the place of this one
                    on = i[at + moved <= sizes[r[i]]], j[at + moved <= sizes[r[i]]]
                    branches.append((r[on[0]], x[on], y[on], np.full(len(on[0]), at + moved)))
            low, high = self.narrowed(now, low, high)
            go = (low < high) & (at < sizes[row])
            row, low, high = row[go], low[go], high[go]
            if not len(row):
                break
        row, low, high, at = (np.concatenate(x) for x in zip(*branches, strict=True)) if branches else (np.zeros(0, np.int64),) * 4
        found = []
        while len(row):
            low, high = self.narrowed(codes[row, at], low, high)
            ended = (at == sizes[row]) & (low < high)
            found.append((row[ended], self.before(low[ended])))
            go = (at < sizes[row]) & (low < high)
            row, low, high, at = row[go], low[go], high[go], at[go] + 1
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2

    def before(self, ranks: np.ndarray) -> np.ndarray:
        """The places of the words that stand after delimiters of these ranks."""
        return self.word_of[ranks] - 1


def _near(batches):
    table = pa.Table.from_batches(list(batches))
    if not table.num_rows:
        return
    for end in (False, True):
        part = table.filter(pc.equal(table["reversed"], end))
        words = [w[::-1] if end else w for w in part["word"].to_pylist()]
        indexed = sorted({w for w, own in zip(words, part["indexed"].to_pylist(), strict=True) if own})
        if not indexed:
            continue
        index = SuffixIndex(indexed)
        queries = sorted(set(words), key=len)
        first = 0
        while first < len(queries):
            last = min(len(queries), first + 4096)
            while last > first + 1 and (last - first) * len(queries[last - 1]) > CHUNK_CELLS:
                last = (first + last) // 2
            chunk = queries[first:last]
            half = np.array([len(q) - len(q) // 2 if end else len(q) // 2 for q in chunk])
            turn = slice(None, None, -1 if end else 1)
            pairs = [(chunk[q][turn], indexed[w][turn]) for q, w in zip(*index.near(chunk, half), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*pairs, strict=True) if pairs else ([], []))], names=["word", "near"])
            first = last


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``(word, near)``, in both directions, of the distinct ``words(word)`` that are one character's change apart.

    A change inserts, deletes or replaces one code point. Words need six code points or more; shorter and null ones are left out.
    """
    sides = (words.where(F.length("word") >= LEAST_CHARS).select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("reversed"))
             .withColumn("shared", F.when(F.col("reversed"), F.substring("word", -SHARED_CHARS, SHARED_CHARS)).otherwise(F.substring("word", 1, SHARED_CHARS))))
    sizes = saved(sides.groupBy("reversed", "shared").agg(F.count("*").alias("size")), "beginnings")
    tasks = max(1, -(-(sizes.agg(F.sum("size")).first()[0] or 0) // TASK_WORDS))
    blocks = F.ceil(F.col("size") / BLOCK_WORDS).cast("int")
    dealt = (sides.join(sizes, ["reversed", "shared"]).select("word", "reversed", "shared", F.pmod(F.xxhash64("word"), blocks).alias("own"),
                                                              F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
             .select("word", "reversed", "shared", "block", (F.col("own") == F.col("block")).alias("indexed")))
    return dealt.repartition(tasks, "reversed", "shared", "block").select("word", "reversed", "indexed").mapInArrow(_near, "word string, near string").distinct()


def _counted(pattern: str):
    found = re.compile(pattern)

    def run(batches):
        for batch in batches:
            counts = Counter()
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(found.findall(text.as_buffer().to_pybytes().lower().decode()))  # bytes.lower() changes ASCII letters only
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
    return run


def vocabulary(docs: DataFrame, least_times: int = 5, text_column: str = "text") -> DataFrame:
    """``(word, n)``: the words of six letters or more that occur ``least_times`` in all texts; ASCII letters in lower case."""
    counts = docs.select(F.col(text_column)).mapInArrow(_counted(f"{WORD}{{{LEAST_CHARS},}}"), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


def spelling_variants(docs: DataFrame, least_times: int = 5, ratio: int = 5, text_column: str = "text") -> DataFrame:
    """Every word of the texts with the usual spelling it is a variant of: ``(word, form, root, n, n_near, form_n)``.

    ``n`` counts a word and ``n_near`` the words one change away. ``form`` is the most frequent of these (of equally
    frequent ones the first in code-point order), if it occurs ``ratio`` times as often as the word; ``root`` follows
    forms to the last one. Words have six letters or more and occur ``least_times`` in all texts; ASCII letters are
    taken in lower case. Null and empty texts have no words, repeated rows count again, and other columns are not read.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms lead to ever more frequent words")
    words = saved(vocabulary(docs, least_times, text_column), "vocabulary")
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    known = saved(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "words-near-others")
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the forms that a root is ahead
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return known.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
