"""Strings of bytes that stand in several documents, found by sorting suffixes one bucket at a time.

Sorting all suffixes of a corpus would move each byte many times, so some steps come before it. Of equal
texts, one goes on. Each string of the least length is known by its anchor, the smallest hash of the shorter
strings within it, and only strings whose anchor stands in several documents go on.
Neighbours with the same anchor travel as one piece of text, so that equal
strings meet in the same task wherever they come from.

A task sorts the suffixes of its pieces bucket by bucket, by their first bytes. Suffixes that
agree there are told apart by the ranks of a difference cover: a sample of positions, ranked
once, that has for any two positions a common distance at which both reach the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.common import SMALL_KEYS, read_table, rows_with, rows_without, saved
from auditlake.llm.shared_marks import in_table, shared_marks
from auditlake.llm.words import mix, power_table, text_bytes

LEAST_BYTES = 50
GRAM_BYTES = 24
GRAM_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], dtype=np.uint64)
PERIOD, COVER = 7, (0, 1, 3)  # any difference modulo 7 is one between members of the cover
CHUNK_BYTES = 128 << 10
PIECE_BYTES = 8 << 20  # of one batch of results
TASK_BYTES = 6 << 20  # of text whose shared pieces one task sorts
BUCKET_SUFFIXES = 1 << 20

_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF)


def words_at(raw: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from every position on, as one number each."""
    raw = np.ascontiguousarray(raw)
    return np.ndarray((max(len(raw) - 7, 0),), dtype=f"{order}u8", buffer=raw if len(raw) > 7 else bytes(8), strides=(1,)).astype(np.uint64)


def anchored(raw: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs ``[begin, stop)`` of starts of strings of ``least`` bytes that have the same anchor, and the anchor's hash.

    ``raw`` holds whole texts that begin and end at the offsets ``at``; no string crosses them.
    """
    if len(raw) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = words_at(raw)
    grams = words[:-16] * GRAM_FACTORS[0] + words[8:-8] * GRAM_FACTORS[1] + words[16:] * GRAM_FACTORS[2]
    smallest = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64)
    window, width = least - GRAM_BYTES + 1, 1
    while width < window:
        step = min(width, window - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    place = (smallest & _LOW).astype(np.int64)
    long = np.diff(at) >= least
    inside = np.zeros(len(place) + 1, dtype=np.int8)
    inside[at[:-1][long]] = 1
    inside[at[1:][long] - least + 1] = -1
    inside = np.cumsum(inside[:-1], dtype=np.int8)
    edges = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (inside[1:] != inside[:-1]))))
    own = inside[edges] == 1
    begins = edges[own]
    return begins, np.append(edges[1:], len(place))[own], mix(grams[place[begins]])


def _chunks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The bytes of a few whole texts at a time, the texts' offsets in them, and the first text's place in the column."""
    raw, at = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK_BYTES, side="right")) - 1)
        yield raw[at[first]:at[last]], at[first:last + 1] - at[first], first
        first = last


def _anchors(least: int):
    def marks(column):
        for raw, at, first in _chunks(column):
            begins, _, found = anchored(raw, at, least)
            yield found, first + np.searchsorted(at, begins, side="right") - 1
    return marks


def _pieces(least: int, tables, with_bytes: bool):
    """Pieces of text whose anchors several documents may have.

    With their bytes, equal pieces among a few thousand are given once, with the smallest id. Without them, each is given with its place.
    """
    def found(column):
        shared, hot = tables.value
        for raw, at, first in _chunks(column):
            begins, stops, marks = anchored(raw, at, least)
            own = in_table(shared, marks)
            begins, stops, marks = begins[own], stops[own], marks[own]
            if not len(begins):
                continue
            split = in_table(hot, marks)
            if split.any():
                times = np.where(split, stops - begins, 1)
                step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                begins, marks, split = np.repeat(begins, times) + step, np.repeat(marks, times), np.repeat(split, times)
                stops = np.where(split, begins + 1, np.repeat(stops, times))
            ends = stops + least - 1
            up, down = power_table(len(raw) + 1)
            sums = np.zeros(len(raw) + 1, dtype=np.uint64)
            np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:len(raw)], out=sums[1:])
            names = mix((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))
            text = np.searchsorted(at, begins, side="right") - 1
            yield raw, at, first + text, text, begins, ends, names, np.where(split, names, marks)

    def placed(batches):
        for batch in batches:
            ids, versions = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for _, at, row, text, begins, ends, names, _ in found(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(ids[row]), pa.array(versions[row]), pa.array((begins - at[text]).astype(np.int64)),
                                                  pa.array((ends - begins).astype(np.int32))], names=["piece", "id", "version", "start", "size"])

    def once(parts):
        names, data, sizes, owners, dealt = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((owners, names))
        first = np.flatnonzero(np.concatenate(([True], names[order][1:] != names[order][:-1])))
        several = owners[order[first]] != owners[order[np.append(first[1:], len(order)) - 1]]
        texts = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.py_buffer(data)])
        kept = order[first]
        return pa.RecordBatch.from_arrays([pa.array(dealt[kept].view(np.int64)), pa.array(names[kept].view(np.int64)), pa.array(owners[kept]), pa.array(several),
                                           texts.take(pa.array(kept))], names=["dealt", "piece", "id", "several", "bytes"])

    def with_text(batches):
        parts, total = [], 0
        for batch in batches:
            ids = batch.column(1).to_numpy()
            for raw, _, row, _, begins, ends, names, dealt in found(batch.column(0)):
                sizes = ends - begins
                offsets = np.concatenate(([0], np.cumsum(sizes)))
                parts.append((names, raw[np.repeat(begins - offsets[:-1], sizes) + np.arange(offsets[-1])], sizes, ids[row], dealt))
                total += int(offsets[-1])
                if total > PIECE_BYTES:
                    yield once(parts)
                    parts, total = [], 0
        if parts:
            yield once(parts)
    return with_text if with_bytes else placed


def ranked(keys: np.ndarray) -> np.ndarray:
    """Ranks from 1, equal ones for equal keys."""
    order = np.argsort(keys, kind="stable")
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.cumsum(np.concatenate(([True], keys[order][1:] != keys[order][:-1])))
    return ranks


def cover_ranks(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """For each position of the difference cover, the rank of the text from there on, by ``depth`` bytes or more."""
    sample = np.flatnonzero(np.isin(np.arange(len(words)) % PERIOD, COVER))
    ranks = np.zeros(len(text) + 2 * depth + PERIOD, dtype=np.int64)
    ranks[sample] = ranked(words[sample] >> np.uint64(8))
    length = PERIOD
    while length < depth:  # a position a multiple of the period further on is in the sample too
        ranks[sample] = ranked(ranks[sample] * (len(sample) + 1) + ranks[sample + length])
        length *= 2
    return ranks


def suffix_groups(text: np.ndarray, starts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of ``starts`` from which ``least`` bytes are equal, as their places in ``starts`` in order and where each group begins.

    Comes bucket by bucket; starts that are alone are left out.
    """
    text = np.concatenate((text, np.zeros(least + 8, np.uint8)))
    words = words_at(text, ">")
    ranks = cover_ranks(text, words, least)
    reach = np.array([[next(d for d in range(PERIOD) if (r + d) % PERIOD in COVER and (s + d) % PERIOD in COVER) for s in range(PERIOD)] for r in range(PERIOD)])
    two = (words[starts] >> np.uint64(48)).astype(np.uint16)
    by_two, ends = np.argsort(two, kind="stable"), np.cumsum(np.bincount(two, minlength=1 << 16))
    low = 0
    while low < len(starts):
        high = int(ends[max(np.searchsorted(ends, low + BUCKET_SUFFIXES, side="right") - 1, np.searchsorted(ends, low, side="right"))])
        bucket = by_two[low:high]
        low = high
        lead = words[starts[bucket]] >> np.uint64(8)
        order = np.argsort(lead, kind="stable")
        bucket, lead = bucket[order], lead[order]
        same = np.concatenate(([False], lead[1:] == lead[:-1], [False]))
        tied = same[1:] | same[:-1]
        group, bucket = np.cumsum(~same[:-1])[tied], bucket[tied]
        if not len(bucket):
            continue
        at = starts[bucket]
        classes = [np.flatnonzero(at % PERIOD == r) for r in range(PERIOD)]
        place = np.zeros(len(at), dtype=np.int64)
        scale = int(ranks.max()) + 1
        for r, one in enumerate(classes):  # how many suffixes of each class come before
            for s, other in enumerate(classes):
                distance = reach[r, s]
                keys = np.sort(group[other] * scale + ranks[at[other] + distance])
                place[one] += np.searchsorted(keys, group[one] * scale + ranks[at[one] + distance])
        order = np.argsort(place, kind="stable")
        at, bucket = at[order], bucket[order]
        equal = np.ones(len(at) - 1, dtype=bool)
        for offset in (*range(0, least - 8, 8), least - 8):
            own = words[at + offset]
            equal &= own[1:] == own[:-1]
        yield bucket, np.flatnonzero(np.concatenate(([True], ~equal)))


def _earlier(least: int):
    """For each piece, the smallest id that has it, and what of it a document of a still smaller id has."""
    def run(batches):
        table = pa.Table.from_batches(list(batches), schema=pa.schema([("piece", pa.int64()), ("id", pa.int64()), ("several", pa.bool_()), ("bytes", pa.binary())]))
        if not table.num_rows:
            return
        names, ids, several = (table[c].to_numpy() for c in ("piece", "id", "several"))
        order = np.lexsort((ids, names))
        first = np.flatnonzero(np.concatenate(([True], names[order][1:] != names[order][:-1])))
        last = np.append(first[1:], len(order)) - 1
        shared = (ids[order[first]] != ids[order[last]]) | np.logical_or.reduceat(several[order], first)
        kept = order[first]
        names, ids = names[kept], ids[kept]
        raw, at = text_bytes(pa.chunked_array([c.cast(pa.large_binary()) for c in table["bytes"].chunks]).take(pa.array(kept)))
        del table
        raw, at = raw[at[0]:at[-1]], at - at[0]
        counts = np.diff(at) - least + 1
        owner = np.repeat(np.arange(len(counts)), counts)
        starts = np.arange(len(owner)) + np.repeat(at[:-1] - (np.cumsum(counts) - counts), counts)
        removed = np.zeros(len(starts), dtype=bool)
        for bucket, begins in suffix_groups(raw, starts, least):
            own = ids[owner[bucket]]
            removed[bucket] = np.repeat(np.minimum.reduceat(own, begins), np.diff(np.append(begins, len(own)))) < own
        edge = np.concatenate(([True], owner[1:] != owner[:-1], [True]))
        on = np.concatenate(([False], removed, [False]))
        begins = np.flatnonzero(removed & (~on[:-2] | edge[:-1]))
        ends = np.flatnonzero(removed & (~on[2:] | edge[1:]))
        spans = np.stack([starts[begins] - at[owner[begins]], starts[ends] - at[owner[begins]] + least], axis=1)
        places = np.concatenate(([0], np.cumsum(np.bincount(owner[begins], minlength=len(names))))) * 2
        cuts = pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), pa.array(spans.ravel().astype(np.int32)))
        told = pa.array(np.flatnonzero(shared | (np.diff(places) > 0)))
        yield pa.RecordBatch.from_arrays([pa.array(names).take(told), pa.array(ids).take(told), cuts.take(told)], names=["piece", "first_id", "cuts"])
    return run


def repeated_spans(docs: DataFrame, least: int = LEAST_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, version, spans)``: byte spans ``(start, end)`` of each text that a document with a smaller id has too.

    Any string of ``least`` bytes that also stands in a document with a smaller id is covered by spans, and nothing
    else is; spans can overlap. ``version`` is a hash of the text, for rows that share an id; these don't
    count as smaller than each other. Null and short texts and rows with a null id have no spans.

    The table of shared anchors grows with the corpus up to a limit. In a corpus with more of them than it can tell apart,
    more pieces are sorted, up to all of the text, and the result stays the same.
    """
    if least < GRAM_BYTES + 8:
        raise ValueError(f"least must be at least {GRAM_BYTES + 8} bytes")
    spark = docs.sparkSession
    texts = docs.select(F.col(text_column).alias("text"), F.col(id_column).cast("long").alias("id"), F.hash(text_column).alias("version"),
                        F.xxhash64(text_column).alias("mark"), F.octet_length(text_column).alias("length")).where("id is not null and text is not null")
    copied = saved(texts.groupBy("mark", "length").agg(F.min("id").alias("original"), F.max("id").alias("last")).where("original < last").drop("last"), "copied-texts")
    few = copied.count() <= SMALL_KEYS
    told = texts.join(F.broadcast(copied) if few else copied, ["mark", "length"], "left")
    copies = told.where(f"id > original and length >= {least}").select("id", "version", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("length").cast("long").alias("end"))).alias("spans")).dropDuplicates(["id", "version"])
    texts = told.where("original is null or id = original").select("text", "id", "version")
    if not few:
        texts = saved(texts, "different-texts")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tables = spark.sparkContext.broadcast(shared_marks(texts.select("text"), _anchors(least), size))

    pieces = texts.mapInArrow(_pieces(least, tables, True), "dealt long, piece long, id long, several boolean, bytes binary")
    earlier = saved(pieces.repartition(max(1, -(-size // TASK_BYTES)), "dealt").select("piece", "id", "several", "bytes")
                    .mapInArrow(_earlier(least), "piece long, first_id long, cuts array<int>"), "earlier-pieces")
    placed = texts.mapInArrow(_pieces(least, tables, False), "piece long, id long, version int, start long, size int")
    whole = F.array(F.struct(F.col("start"), (F.col("start") + F.col("size")).alias("end")))
    part = F.transform(F.sequence(F.lit(0), F.size("cuts") - 2, F.lit(2)),
                       lambda i: F.struct((F.col("start") + F.get("cuts", i)).alias("start"), (F.col("start") + F.get("cuts", i + 1)).alias("end")))
    found = (placed.join(earlier, "piece").where("id > first_id or size(cuts) > 0")
             .select("id", "version", F.explode(F.when(F.col("id") > F.col("first_id"), whole).otherwise(part)).alias("span"))
             .groupBy("id", "version").agg(F.collect_list("span").alias("spans")))
    return found.union(copies)


def _cut(batches):
    for batch in batches:
        rows = []
        spans = batch.column(2)
        for i, text in enumerate(batch.column(1)):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            own, kept, n_spans, done = spans[i].values, [], 0, 0
            if own is not None:
                starts, ends = (own.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(starts, kind="stable")
                starts, ends = starts[order], np.maximum.accumulate(ends[order])
                first = np.flatnonzero(np.concatenate(([True], starts[1:] > ends[:-1])))
                for begin, end in zip(starts[first].tolist(), ends[np.append(first[1:], len(ends)) - 1].tolist(), strict=True):
                    kept.append(raw[done:begin])
                    done = end
                n_spans = len(first)
            kept = b"".join((*kept, raw[done:]))
            rows.append((len(raw), len(raw) - len(kept), n_spans, kept))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(),) * 3 + (pa.binary(),), strict=True))],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_bytes(docs: DataFrame, least: int = LEAST_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each row: its text without what documents of smaller ids have.

    Removes each byte covered by a string of ``least`` bytes that also stands in a document with a smaller id, in
    the given texts and not in what is left of them. ``kept`` has the other bytes; a cut can fall within a
    character. Null texts are taken as empty, rows with a null id are kept whole, and repeated rows are cut alike.
    Other columns are not read.
    """
    spans = saved(repeated_spans(docs, least, id_column, text_column), "repeated-spans")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.hash(text_column).alias("version"))
    cut = spans.select("id").distinct()  # only these texts are shuffled
    parts = rows_with(rows, cut, "id").join(spans, ["id", "version"], "left").select("id", "text", "spans").union(
        rows_without(rows, cut, "id").select("id", "text", F.lit(None).cast(spans.schema["spans"].dataType)))
    return parts.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 50 bytes or more that earlier ones have, as sizes and a digest of what is left."""
    kept = without_repeated_bytes(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
