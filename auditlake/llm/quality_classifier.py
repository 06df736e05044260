"""A quality score from document statistics: random Fourier features, ridge regression, isotonic calibration.

Random cosines of the standardised statistics approximate a Gaussian kernel, so
a linear fit over them follows curved boundaries. Each partition sums its part
of the normal equations; only these sums leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.common import read_table, rows_with, saved
from auditlake.llm.words import SPACED, gram_hashes, text_bytes, word_hashes

FEATURES = 256
RIDGE = 1e-3
KERNEL_WIDTH = 3.0
MOST_LABELS = 200_000  # labelled documents to fit on: those with the smallest hash of their id
BINS = 1000

_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_STOP = np.array([chr(b) in ".,;:" for b in range(256)])


def statistics(column: pa.Array) -> np.ndarray:
    """Statistics of each text, one row for each; empty and null texts give the same row."""
    raw, at = text_bytes(column)
    words, first = word_hashes(column, SPACED)

    def counted(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(kind[raw[at[0]:at[-1]]], dtype=np.int64)))
        return np.diff(sums[at - at[0]])

    n_bytes, n_words, n_letters = np.diff(at), np.diff(first), counted(_LETTER)
    spaced, digits, upper, stops = (counted(k) for k in (~SPACED, _DIGIT, _UPPER, _STOP))
    other = n_bytes - n_letters - spaced - digits - stops
    distinct, repeated = np.zeros(len(n_words)), np.zeros(len(n_words))
    for i in range(len(n_words)):
        own = words[first[i]:first[i + 1]]
        if len(own):
            distinct[i] = len(np.unique(own)) / len(own) ** 0.8
            grams = gram_hashes(own, min(4, len(own)))
            repeated[i] = 1 - len(np.unique(grams)) / len(grams)
    letters, size = n_letters + 5, n_words + 5
    return np.stack([np.log1p(n_words), np.log((n_bytes - spaced + 30) / size), np.sqrt(other / size), np.sqrt(digits / size),
                     np.sqrt(upper / letters), np.sqrt(stops / size), distinct, np.sqrt(repeated)], axis=1)


class Model:
    """The fitted scaling, random frequencies, weights and calibration curve."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.waves = rng.normal(size=(len(mean), FEATURES)) / KERNEL_WIDTH
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.at, self.chance = np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(z @ self.waves + self.phases) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.at, self.chance)


def _sums(rows: DataFrame, parts) -> list[np.ndarray]:
    """Adds up what ``parts(x, y)`` gives for each batch; a partition sends one row of sums."""
    def run(batches):
        total = None
        for batch in batches:
            x = np.array(batch.column(0).to_pylist())
            if len(x):
                now = parts(x, batch.column(1).to_numpy(zero_copy_only=False).astype(float))
                total = now if total is None else [a + b for a, b in zip(total, now, strict=True)]
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([[t.ravel().tolist() for t in total]], pa.list_(pa.list_(pa.float64())))], names=["sums"])

    total = None
    for row in rows.select("x", "label").mapInArrow(run, "sums array<array<double>>").toLocalIterator():
        now = [np.array(s) for s in row.sums]
        total = now if total is None else [a + b for a, b in zip(total, now, strict=True)]
    return total or []


def pooled(at: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step curve closest to the shares ``good / n``, as points to interpolate between."""
    blocks: list[list[float]] = []
    for x, g, m in zip(at, good, n, strict=True):
        blocks.append([g, m, x, x])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g2, m2, _, high = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g2, blocks[-1][1] + m2, blocks[-1][2], high]
    points = [(x, (g + 0.5) / (m + 1)) for g, m, low, high in blocks for x in (low, high)]
    x, y = map(np.array, zip(*points, strict=True))
    return x, np.maximum.accumulate(y)


def fit(labelled: DataFrame) -> Model | None:
    """Fits on rows ``(x, label, fold)``: weights on fold 0, calibration on the others. None without any row of fold 0."""
    first, rest = labelled.where("fold = 0"), labelled.where("fold != 0")
    moments = _sums(first, lambda x, y: [x.sum(0), (x * x).sum(0), np.array([float(len(x))])])
    if not moments:
        return None
    mean = moments[0] / moments[2]
    model = Model(mean, np.sqrt(np.maximum(moments[1] / moments[2] - mean**2, 1e-4)))
    gram, target = _sums(first, lambda x, y: [(f := model.features(x)).T @ f, f.T @ y])
    gram = gram.reshape(FEATURES + 1, -1)
    model.weights = np.linalg.solve(gram + RIDGE * np.eye(len(gram)) * max(gram[-1, -1], 1) / FEATURES, target)

    def binned(x, y):
        k = np.clip(((model.raw(x) + 0.5) / 2 * BINS).astype(int), 0, BINS - 1)
        return [np.bincount(k, y, BINS), np.bincount(k, minlength=BINS).astype(float)]

    good, n = _sums(rest, binned) or _sums(first, binned)
    used = np.flatnonzero(n)
    model.at, model.chance = pooled((used + 0.5) / BINS * 2 - 0.5, good[used], n[used])
    return model


def _described(batches):
    for batch in batches:
        x = statistics(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(x), pa.list_(pa.float64()))], names=["doc_id", "x"])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``docs(doc_id, text)``.

    Learns from ``labels(doc_id, quality)`` except the third of ids where
    ``crc32(doc_id) % 3`` is 1, which is held out. At most ``MOST_LABELS`` labelled documents are used.
    Only the text enters a score. Null texts score as empty ones. Labels that are
    null or not 0 or 1 are ignored; without any usable label, every score is 0.5.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    held_out = F.coalesce(fold == 1, F.lit(False))
    chosen = saved(labels.where("quality in (0, 1)").where(~held_out).where("doc_id is not null")
                   .groupBy("doc_id").agg(F.max("quality").alias("label"))
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELS), "labels")
    texts = rows_with(docs.select("doc_id", "text"), chosen.select("doc_id"), "doc_id")
    described = texts.mapInArrow(_described, "doc_id long, x array<double>")
    model = fit(saved(described.join(chosen, "doc_id").select("x", "label", fold.alias("fold")), "labelled-statistics"))

    def score(batches):
        for batch in batches:
            y = model.score(statistics(batch.column(1))) if model else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.clip(y, 0, 1))], names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones that are not held out."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
