"""Hashes of the words and word sequences of whole texts, computed for an Arrow column at once.

Words are runs of bytes of a class; every non-ASCII byte belongs to a word.
Only ASCII letters change case. A text is never copied into Python strings, so
a batch costs a few array operations whatever the number of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = 1 << 20  # bytes of text at a time
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

#: Bytes of words that white space separates.
SPACED = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64) + np.uint64(1)
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, ``n`` of each or more."""
    if _powers.get("n", 0) < n:
        size = max(n, _STEP + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
        _powers["n"] = size
    return _powers["up"], _powers["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offset of each text in them (one more than texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, at


def in_parts(column: pa.Array) -> Iterator[pa.Array]:
    """The texts of a column in order, in parts of about ``_STEP`` bytes, so that the hashes of few texts are held at once."""
    begins = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // _STEP
    cuts = [0, *(np.flatnonzero(np.diff(begins)) + 1).tolist(), len(column)]
    for low, high in zip(cuts, cuts[1:]):
        yield column.slice(low, high - low)


def word_hashes(column: pa.Array, in_word: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a string column, and the index of each text's first word.

    The second array has one entry more than texts. Null texts have no words.
    """
    raw, at = text_bytes(column)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    low, end = int(at[0]), int(at[-1])
    while low < end:
        high, step = end, _STEP
        while low + step < end:  # cut after a byte that ends every word before it
            gaps = np.flatnonzero(~in_word[raw[low:low + step]])
            if len(gaps):
                high = low + int(gaps[-1]) + 1
                break
            step *= 2
        piece = raw[low:high]
        word = in_word[piece]
        first = np.zeros(len(piece) + 1, dtype=bool)  # where a text begins
        first[at[(at >= low) & (at <= high)] - low] = True
        begins = np.flatnonzero(word & (first[:-1] | ~np.concatenate(([False], word[:-1]))))
        ends = np.flatnonzero(word & (first[1:] | ~np.concatenate((word[1:], [False])))) + 1
        up, down = power_table(len(piece))
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_LOWER[piece] * up[:len(piece)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[begins]) * down[begins]))
        starts.append(begins + low)
        low = high
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at)


def words_by_text(column: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn; see ``word_hashes``."""
    for part in in_parts(column):
        words, at = word_hashes(part)
        for begin, end in zip(at[:-1], at[1:], strict=True):
            yield words[begin:end]


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` consecutive words (none if there are fewer)."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(k):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[j:j + n]
    return mix(out)
