"""Tells which hashes occur in several texts, without moving each hash with the text it comes from.

Tasks send only 32 bits of each distinct hash, in segments by its first bits. What comes back to all
tasks is a table of bits, where each hash has two places. It grows with the corpus, by one bit for 8 to 16 bytes of text,
so that it stays mostly empty: a hash of a single text rarely passes it by chance, and
later steps need to shuffle little else than what texts really share.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLE_BITS = (26, 30)  # least and most; 8 to 128 MB
BYTES_PER_BIT = 16  # of text
PLACE_FACTORS = np.array([1, 0x9E3779B1], dtype=np.uint32)
SKETCH_MARKS = 1 << 20
SEGMENT_BYTES = 64 << 20  # of text whose hashes one task compares
HOT_BATCHES = 1000  # with the same hash


def _sketched(marks_of, bits: int):
    """Distinct hashes by segment (their first ``bits``), each with its next 32 bits; twice, if several texts have it."""
    def sketch(marks, texts):
        marks, texts = np.concatenate(marks), np.concatenate(texts)
        order = np.lexsort((texts, marks))
        marks, texts = marks[order], texts[order]
        first = np.flatnonzero(np.concatenate(([True], marks[1:] != marks[:-1])))
        several = texts[first] != texts[np.append(first[1:], len(marks)) - 1]
        marks = np.repeat(marks[first], 1 + several)
        segment = (marks >> np.uint64(64 - bits)).astype(np.int64)
        values = (marks >> np.uint64(32 - bits)).astype(np.uint32)
        cut = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        return pa.RecordBatch.from_arrays([pa.array(segment[cut]), pa.array([x.tobytes() for x in np.split(values, cut[1:])], pa.binary())], names=["segment", "marks"])

    def run(batches):
        marks, texts, size, number = [], [], 0, 0
        for batch in batches:
            for found, text in marks_of(batch.column(0)):
                marks.append(found)
                texts.append(number + text)
                size += len(found)
                if size > SKETCH_MARKS:
                    yield sketch(marks, texts)
                    marks, texts, size = [], [], 0
            number += len(batch)
        if size:
            yield sketch(marks, texts)
    return run


def _places(values: np.ndarray, factor: np.uint32, width: int) -> np.ndarray:
    """One of the places, of ``width`` bits, that hashes have in their segment."""
    return (values * factor) >> np.uint32(32 - width)


def _compared(widths: tuple[int, int], hot: int):
    """Two bit tables for each segment: hashes of several texts, and those of very many batches."""
    def run(batches):
        segments = {}
        for batch in batches:
            for segment, marks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                segments.setdefault(segment, []).append(np.frombuffer(marks, dtype=np.uint32))
        while segments:
            segment, marks = segments.popitem()
            values = np.concatenate(marks)
            del marks
            values.sort()
            tables = []
            for least, width in zip((2, hot), widths, strict=True):
                last = values[least - 1:]
                often = last[last == values[:len(last)]]
                table = np.zeros(1 << width, dtype=bool)
                for factor in PLACE_FACTORS:
                    table[_places(often, factor, width)] = True
                tables.append(zlib.compress(np.packbits(table).tobytes(), 1))
            yield pa.RecordBatch.from_arrays([pa.array([segment]), *(pa.array([t], pa.binary()) for t in tables)], names=["segment", "shared", "hot"])
    return run


def shared_marks(texts: DataFrame, marks_of: Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit tables of the 64-bit hashes that several texts have, and of those that very many batches have; see ``in_table``.

    ``marks_of`` gives hashes of a text column with the places of their texts; ``size`` is the texts' size in bytes.
    """
    bits = min(20, max(4, ceil(log2(max(size, 1) / SEGMENT_BYTES))))
    least, most = TABLE_BITS
    widths = min(most, max(least, ceil(log2(max(size, 1) / BYTES_PER_BIT)))) - bits, least - bits  # few hashes are in very many batches
    sketches = texts.mapInArrow(_sketched(marks_of, bits), "segment long, marks binary").repartition(max(1, min(1 << bits, size >> 20)), "segment")
    shared, hot = (np.zeros((1 << bits, 1 << (width - 3)), dtype=np.uint8) for width in widths)
    for row in sketches.mapInArrow(_compared(widths, HOT_BATCHES), "segment long, shared binary, hot binary").toLocalIterator():
        shared[row.segment], hot[row.segment] = (np.frombuffer(zlib.decompress(x), dtype=np.uint8) for x in (row.shared, row.hot))
    return shared, hot


def in_table(table: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether each hash is in a bit table. One that isn't can be told wrongly; one that is can't."""
    bits, width = (n.bit_length() - 1 for n in (table.shape[0], table.shape[1] * 8))
    found = np.arange(len(marks))
    for factor in PLACE_FACTORS:
        own = marks[found]
        place = _places((own >> np.uint64(32 - bits)).astype(np.uint32), factor, width)
        found = found[(table[(own >> np.uint64(64 - bits)).astype(np.int64), place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1]
    passed = np.zeros(len(marks), dtype=bool)
    passed[found] = True
    return passed
