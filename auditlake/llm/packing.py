"""Packs documents into training sequences of one length, next to documents on the same subject.

Documents go to the same task if the smallest hash among their rarer words is the same. A
task takes them in shards, builds an inverted index over each shard and starts a
sequence with a seed document. The unused documents that BM25 ranks highest for
the seed fill the sequence, and the one that does not fit is cut: what is left of it
is the next seed. Only the last sequence of a task is padded.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.common import read_table, saved, summed
from auditlake.llm.words import word_hashes

LENGTH = 2048
END_ID = 1
TERM_BITS = 18  # words are counted and indexed by so many bits of their hash
SHARD_DOCUMENTS = 2000
SHARD_TOKENS = 8_000_000
PARTITION_BYTES = 48 << 20
QUERY_TERMS = 24
RARER = 100
KEY_DOCUMENTS = 5000
LONGEST_GAP = 10_000  # characters of white space that the faster encoder takes at a time
K1, B = 1.2, 0.75

#: The split pattern of byte-level BPE vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(definition: str) -> Callable[[str], list[int]]:
    """An encoder for a byte-level BPE tokenizer, given as the JSON text of its file.

    Gives the ids of the ``tokenizers`` library, several times as fast. In
    such files a printable byte stands for itself and the others, in order, for
    the characters from U+0100 on. Ids follow the order of merges. Texts with very long white space,
    which end the faster encoder, go to that library itself.
    """
    file = json.loads(definition)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    gap, exact = re.compile(rf"\s{{{LONGEST_GAP}}}"), []

    def encode(text: str) -> list[int]:
        if not gap.search(text):
            return fast.encode(text, allowed_special="all")
        if not exact:
            exact.append(tokenizers.Tokenizer.from_str(definition))
        return exact[0].encode(text, add_special_tokens=False).ids

    return encode


class Shard:
    """An inverted index over the words of a few thousand texts, with BM25 weights."""

    def __init__(self, terms: list[np.ndarray], rarity: np.ndarray):
        self.n = len(terms)
        distinct = [np.unique(t, return_counts=True) for t in terms]
        sizes = np.array([len(t) for t in terms], dtype=float)
        self.first = np.concatenate(([0], np.cumsum([len(t) for t, _ in distinct])))
        term = np.concatenate([t for t, _ in distinct])
        times = np.concatenate([c for _, c in distinct]).astype(float)
        docs = np.repeat(np.arange(self.n), np.diff(self.first))
        weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[docs] / max(sizes.mean(), 1)))
        _, self.local = np.unique(term, return_inverse=True)
        order = np.argsort(self.local, kind="stable")
        self.docs, self.weight = docs[order], weight[order]
        self.begin = np.concatenate(([0], np.cumsum(np.bincount(self.local)))).astype(np.int64)
        self.own_weight = np.where(np.diff(self.begin)[self.local] > 1, weight, 0) if len(term) else weight

    def scores(self, seed: int) -> np.ndarray:
        """BM25 scores of all texts for the heaviest words of one of them."""
        own = slice(self.first[seed], self.first[seed + 1])
        best = np.argsort(-self.own_weight[own], kind="stable")[:QUERY_TERMS]
        spans = [slice(self.begin[t], self.begin[t + 1]) for t in self.local[own][best]]
        if not spans:
            return np.zeros(self.n)
        return np.bincount(np.concatenate([self.docs[s] for s in spans]), np.concatenate([self.weight[s] for s in spans]), self.n)


def fill(lengths: np.ndarray, shard: Shard, room: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(text, start, length)`` that use every id once; all but the last are full."""
    free, start = lengths > 0, np.zeros(len(lengths), dtype=np.int64)
    sequences, seed, oldest = [], -1, 0
    while True:
        if seed < 0:
            while oldest < len(free) and not free[oldest]:
                oldest += 1
            if oldest == len(free):
                return sequences
            seed = oldest
        free[seed] = False
        now, space, cut = [], room, -1
        scores = np.where(free, shard.scores(seed), -1.0)
        for d in (seed, *np.argsort(-scores, kind="stable")):
            if scores[d] < 0 and d != seed:
                break
            piece = int(min(space, lengths[d] - start[d]))
            now.append((int(d), int(start[d]), piece))
            start[d] += piece
            space -= piece
            free[d] = False
            cut = int(d) if start[d] < lengths[d] else -1
            if not space:
                break
        sequences.append(now)
        seed = cut


def _nearby(counts, documents: int):
    """A key for each text: the smallest hash of its words that at most one in ``RARER`` documents has.

    A word of more documents than a task should get has several keys, each for a part of the documents.
    """
    def run(batches):
        for batch in batches:
            words, at = word_hashes(batch.column(1))
            often = counts.value[(words >> np.uint64(64 - TERM_BITS)).astype(np.int64)]
            ranked = np.where(often * RARER <= documents, words >> np.uint64(1), words | np.uint64(1 << 63))
            near = np.zeros(len(at) - 1, dtype=np.int64)
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                if at[i + 1] > at[i]:
                    place = at[i] + int(ranked[at[i]:at[i + 1]].argmin())
                    near[i] = int(words[place] >> np.uint64(1)) ^ ((doc_id or 0) % max(1, -(-int(often[place]) // KEY_DOCUMENTS)))
                else:
                    near[i] = (doc_id or 0) % 1024
            yield pa.RecordBatch.from_arrays([pa.array(near), batch.column(0), batch.column(1)], names=["near", "doc_id", "text"])
    return run


def _term_counts(batches):
    counts = np.zeros(1 << TERM_BITS, dtype=np.int64)
    for batch in batches:
        words, at = word_hashes(batch.column(1))
        terms = (words >> np.uint64(64 - TERM_BITS)).astype(np.int64)
        for i in range(len(at) - 1):
            counts[np.unique(terms[at[i]:at[i + 1]])] += 1
    yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], names=["counts"])


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
ENCODED = "ids array<int>"


def pack(docs: DataFrame, tokenizer_path: str, with_ids: bool = False, length: int = LENGTH) -> DataFrame:
    """The pieces of ``docs(doc_id, text)`` in sequences of ``length`` ids; with ``with_ids`` also the ids themselves.

    A document gives the ids of its text and then ``END_ID``. Pieces say where they begin in these ids
    (``start``) and in their sequence (``offset``). A document longer than a sequence first fills
    sequences of its own. Null and empty texts give one piece of one id. Repeated
    rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = docs.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("n")).first()
    # Saved first: its sums are added in fewer tasks than read the texts.
    found = summed(saved(texts.mapInArrow(_term_counts, "counts binary"), "term-counts"), 1 << TERM_BITS)
    counts = spark.sparkContext.broadcast(found)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def run(batches):
        sequence = TaskContext.get().partitionId() << 32
        encode = encoder(definition.value)
        rarity = np.log(1 + (total.n - counts.value + 0.5) / (counts.value + 0.5)).astype(np.float32)
        waiting, size = [], 0

        def packed():
            nonlocal sequence
            words, at = word_hashes(pa.array([t for _, t, _ in waiting], pa.string()))
            terms = (words >> np.uint64(64 - TERM_BITS)).astype(np.int64)
            ids = [i for _, _, i in waiting]
            whole = [len(i) // length * length for i in ids]
            sequences = [[(d, s, length)] for d, w in enumerate(whole) for s in range(0, w, length)]
            rest = np.array([len(i) - w for i, w in zip(ids, whole, strict=True)])
            index = Shard([terms[at[d]:at[d + 1]] for d in range(len(ids))], rarity)
            sequences += [[(d, whole[d] + s, n) for d, s, n in x] for x in fill(rest, index, length)]
            rows = []
            for pieces in sequences:
                offset = 0
                for d, s, n in pieces:
                    part = ids[d][s:s + n]
                    rows.append((waiting[d][0], s, n, zlib.crc32(part.astype("<u4").tobytes()), len(ids[d]), sequence, offset, part.astype(np.int32)))
                    offset += n
                sequence += 1
            columns = list(zip(*rows, strict=True))
            names = [x.split()[0] for x in PIECES.split(", ")]
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
            if with_ids:
                names, arrays = [*names, "ids"], [*arrays, pa.array(columns[7], pa.list_(pa.int32()))]
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(1), batch.column(2), strict=True):
                text = text.as_py() or ""
                ids = np.append(np.array(encode(text), dtype=np.uint32), np.uint32(END_ID))
                waiting.append((doc_id.as_py(), text, ids))
                size += len(ids)
                if len(waiting) >= SHARD_DOCUMENTS or size >= SHARD_TOKENS:
                    yield packed()
                    waiting, size = [], 0
        if waiting:
            yield packed()

    tasks = max(1, -(-(total.bytes or 0) // PARTITION_BYTES), spark.sparkContext.defaultParallelism if (total.n or 0) > 10_000 else 1)
    return (texts.mapInArrow(_nearby(counts, total.n), "near long, doc_id long, text string").repartition(tasks, "near")
            .sortWithinPartitions("near", "doc_id").mapInArrow(run, PIECES + (", " + ENCODED if with_ids else "")))


def default_tokenizer() -> str:
    """The 50,000-token byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 ids."""
    return pack(read_table(spark, data_dir, "documents"), default_tokenizer())
