"""Turns documents into fill-in-the-middle examples: a text is cut in two places and its parts change order.

Cuts are drawn in units, characters or words, by hashes of the document's id. A
text is seen as blocks of a fixed number of bytes. A Fenwick tree over the blocks
stores how many units and how many code points begin in each, so that a cut is found
by descending the tree to its block and looking at that block alone.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.llm.common import read_table
from auditlake.llm.words import SPACED, text_bytes

MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
BLOCK = 4096  # bytes
OUTPUT_BYTES = 32 << 20  # of one batch of results


class BlockTree:
    """A Fenwick tree over blocks, each with a number of units and of code points."""

    def __init__(self, units: list[int], points: list[int]):
        self.size = len(units)
        self.units, self.points = [0, *units], [0, *points]
        for i in range(1, self.size + 1):
            parent = i + (i & -i)
            if parent <= self.size:
                self.units[parent] += self.units[i]
                self.points[parent] += self.points[i]

    def find(self, unit: int) -> tuple[int, int, int]:
        """The block in which a unit begins (the number of blocks, if there are fewer units), and the units and code points before it."""
        block = before = points = 0
        step = 1 << self.size.bit_length()
        while step := step >> 1:
            if block + step <= self.size and before + self.units[block + step] <= unit:
                block += step
                before += self.units[block]
                points += self.points[block]
        return block, before, points


def unit_starts(raw: np.ndarray, at: np.ndarray, units: str) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts, whether a unit and whether a code point begins there.

    A word is a run without ASCII white space together with the white space before it. White space at the end is a word too.
    """
    points = (raw & 0xC0) != 0x80
    if units == "characters":
        return points, points
    space = ~SPACED[raw]
    begins = space & ~np.concatenate(([False], space[:-1]))
    begins[at[:-1][at[:-1] < at[1:]]] = True
    return begins, points


def cut(starts: np.ndarray, points: np.ndarray, tree: BlockTree, unit: int) -> tuple[int, int]:
    """The byte at which a unit begins, and the code points before it; the end of the text if there are fewer units."""
    block, before, chars = tree.find(unit)
    if block == tree.size:
        return len(starts), chars
    begin = block * BLOCK
    place = int(np.flatnonzero(starts[begin:begin + BLOCK])[unit - before])
    return begin + place, chars + int(np.count_nonzero(points[begin:begin + place]))


def _transformed(schema: pa.Schema, seed: int, percent: int, suffix_first: int, markers: tuple[str, str, str], units: str):
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in markers)

    def example(raw, starts, points, key):
        digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
        edges = range(0, len(raw), BLOCK)
        counts = [np.add.reduceat(x, edges, dtype=np.int64).tolist() if len(raw) else [] for x in (starts, points)]
        n, text = sum(counts[0]), raw.tobytes()
        if not text or h3 % 100 >= percent or any(m in text for m in (prefix_mark, suffix_mark, middle_mark)):
            return n, "plain", None, None, text
        tree = BlockTree(*counts)
        (a, chars_a), (b, chars_b) = (cut(starts, points, tree, unit) for unit in sorted((h1 % (n + 1), h2 % (n + 1))))
        prefix, suffix = prefix_mark + text[:a], suffix_mark + text[b:]
        form, first, second = ("spm", suffix, prefix) if h4 % 100 < suffix_first else ("psm", prefix, suffix)
        return n, form, chars_a, chars_b - chars_a, b"".join((first, second, middle_mark, text[a:b]))

    def run(batches):
        for batch in batches:
            raw, at = text_bytes(batch.column(2))
            base, raw = int(at[0]), raw[at[0]:at[-1]]
            starts, points = unit_starts(raw, at - base, units)
            rows, first, size = [], 0, 0
            for i, key in enumerate(batch.column(1).to_pylist()):
                own = slice(int(at[i]) - base, int(at[i + 1]) - base)
                rows.append(example(raw[own], starts[own], points[own], key or ""))
                size += len(rows[-1][-1])
                if size > OUTPUT_BYTES or i + 1 == len(batch):
                    columns = [batch.column(0).slice(first, len(rows)), *(pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), list(schema)[1:], strict=True))]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                    rows, first, size = [], i + 1, 0
    return run


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20, markers: tuple[str, str, str] = MARKERS,
                   units: str = "characters", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One example for each row of ``docs``: ``(id, n, form, prefix_chars, middle_chars, output)``.

    A text of ``n`` units (``characters``, which are code points, or ``words``) is cut
    before two units drawn from the hash of ``seed`` and its id. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` for
    ``suffix_first`` percent of the examples, or ``plain`` for a text that stays as it is: one that is null (taken as
    empty) or empty, contains a marker, or isn't among the ``percent`` that are transformed. Plain texts have null
    lengths. Rows of equal id are cut at the same draws; a null id counts as an empty one. Other columns are not read.
    """
    if units not in ("characters", "words"):
        raise ValueError("units must be characters or words")
    if len(set(markers)) != 3 or any(not m or any(m[:i] == m[-i:] for i in range(1, len(m))) for m in markers):
        raise ValueError("markers must be three different texts, none of which begins as it ends")
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
                           T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())])
    arrow = pa.schema([(id_column, pa.null()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])
    rows = docs.select(F.col(id_column), F.col(id_column).cast("string").alias("key"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_transformed(arrow, seed, percent, suffix_first, markers, units), schema)


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text from which an example was made."""
    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        one = F.substring_index(F.substr(output, F.lit(len(first) + 1)), second, 1)
        rest = F.substr(output, F.length(one) + len(first) + len(second) + 1)
        two = F.substring_index(rest, markers[2], 1)
        return one, two, F.substr(rest, F.length(two) + len(markers[2]) + 1)

    prefix, suffix, middle = parts(markers[0], markers[1])
    suffix_2, prefix_2, middle_2 = parts(markers[1], markers[0])
    return (F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(prefix_2, middle_2, suffix_2)).otherwise(output))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
