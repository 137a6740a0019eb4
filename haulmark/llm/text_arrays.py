"""Texts of an Arrow batch as numpy arrays: bytes, words and word shingles.

Words are runs of bytes other than the six ASCII white-space characters.
Callers put a white-space character before every text, so words never run
from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_rng = np.random.default_rng(20250101)
_LETTERS = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = int(_PLACES[0])
_BACK = pow(_STEP, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(29))


def combined(columns: list[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per row of several hash columns; their order counts."""
    total = np.full(len(columns[0]), len(columns), np.uint64)
    for place, column in zip(_PLACES, columns, strict=False):
        total += column.astype(np.uint64, copy=False) * place
    return mixed(total)


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` for runs of rows of about ``most`` bytes.

    A longer text forms a block of its own; nulls count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, end, whole[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def _power(base: int, n: int) -> np.ndarray:
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        kept = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        kept[0] = 1
        kept = np.multiply.accumulate(kept)
        if len(kept) <= 4 * BLOCK_BYTES:
            _powers[base] = kept
    return kept[:n]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(start, hash)`` of every word of ``data``, worked off in pieces cut at white space."""
    starts, hashes, low = [], [], 0
    while low < len(data):
        high = min(low + BLOCK_BYTES, len(data))
        if high < len(data):
            gaps = np.flatnonzero(SPACES[data[low:high]])
            if len(gaps) and gaps[-1]:
                high = low + int(gaps[-1])
            else:
                after = np.flatnonzero(SPACES[data[high:]])
                high = high + int(after[0]) if len(after) else len(data)
        piece = data[low:high]
        inside = np.zeros(len(piece) + 2, np.int8)
        inside[1:-1] = ~SPACES[piece]
        change = np.diff(inside)
        begin, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_LETTERS[piece] * _power(_STEP, len(piece)), out=sums[1:])
        starts.append(begin + low)
        hashes.append(mixed((sums[end] - sums[begin]) * _power(_BACK, len(piece) + 1)[begin]))
        low = high
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles, text by text.

    Returns ``(hashes, first, words)``: the shingles of text ``i`` are
    ``hashes[first[i]:first[i + 1]]``; ``words`` counts its words. A text of
    fewer words has one shingle of all of them, a text without words none.
    """
    starts, words = word_hashes(data)
    at = np.searchsorted(starts, offsets)
    counts = np.diff(at)
    each = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(each)])
    out = np.zeros(first[-1], np.uint64)
    if len(words) >= size:
        spans = combined([words[i : len(words) - size + 1 + i] for i in range(size)])
        long = np.repeat(counts >= size, each)
        shift = np.repeat(at[:-1] - first[:-1], each)
        out[long] = spans[(np.arange(len(out)) + shift)[long]]
    for n in range(1, size):
        few = np.flatnonzero(counts == n)
        if len(few):
            out[first[few]] = combined([words[at[few] + i] for i in range(n)])
    return out, first, counts
