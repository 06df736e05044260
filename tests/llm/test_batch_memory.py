"""Steps over large batches of made-up texts hold the hashes of a few texts at a time."""

from __future__ import annotations

import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from auditlake.llm.shared_marks import PLACE_FACTORS, _compared


def peak(run) -> int:
    """Most bytes that Python and numpy hold while the results of ``run`` are read and dropped."""
    tracemalloc.start()
    for _ in run():
        pass
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return most


def test_marks_are_compared_in_little_memory():
    values = np.random.default_rng(3).integers(0, 1 << 32, 4_000_000, dtype=np.uint32)
    rows = lambda *parts: iter([pa.RecordBatch.from_arrays([pa.array([0] * len(parts)), pa.array([p.tobytes() for p in parts], pa.binary())], names=["segment", "marks"])])
    assert peak(lambda: _compared((10, 10), 1000)(rows(values))) < 4 * values.nbytes

    values = np.array([5, 6, 7, 6, 7, 7, 8], np.uint32) * np.uint32(1 << 24)
    found = next(_compared((20, 20), 3)(rows(values[:3], values[3:])))
    for column, often in (("shared", values[1:3]), ("hot", values[2:3])):
        table = np.unpackbits(np.frombuffer(zlib.decompress(found[column][0].as_py()), np.uint8))
        assert np.flatnonzero(table).tolist() == sorted({int(x) for factor in PLACE_FACTORS for x in (often * factor) >> np.uint32(12)})
    assert len(list(_compared((20, 20), 3)(rows(values[:1])))) == 1  # fewer marks than are asked for
