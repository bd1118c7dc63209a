"""NumPy helpers for whole Arrow batches of texts: bytes, words, range hashes and winnowing.

Tasks get their rows in Arrow batches. These helpers treat a batch as one flat
array with offsets, so no Python code runs per word or per character.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 21           # characters or symbols hashed at a time, which bounds a task's memory
_SYMBOLS = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int, inverse: bool) -> np.ndarray:
    base = pow(BASE, -1, 2**64) if inverse else BASE
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """``BASE**i`` (or its inverse) modulo 2**64 for i below ``n``."""
    return _powers(1 << max(12, int(n).bit_length()), inverse)[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every ``values[start:end]``; equal ranges hash alike wherever they lie."""
    n = len(values)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(n), out=prefix[1:])
    h = (prefix[ends] - prefix[starts]) * powers(n + 1, True)[starts]
    return mix(h + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column as one array, and the offsets of its rows (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[at[0]:at[-1]], at - at[0]


def text_batches(batches, column: str = "text", most: int = 4 * BLOCK):
    """Cuts Arrow batches so that one holds about ``most`` bytes of text, or a single longer text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        for lo, hi in row_blocks(np.r_[0, np.cumsum(size, dtype=np.int64)], most):
            yield batch.slice(lo, hi - lo)


def row_blocks(offsets: np.ndarray, most: int = BLOCK):
    """Ranges of rows of about ``most`` elements together; a longer row stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def lower_ascii(flat: np.ndarray) -> np.ndarray:
    """A copy with A-Z in lower case."""
    return np.where((flat >= 65) & (flat <= 90), flat + np.uint8(32), flat)


def find_words(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without space or control white space) of every row: starts, ends, first word of each row."""
    inside = ~((flat == 32) | ((flat >= 9) & (flat <= 13)))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(flat))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every word, made in blocks of bounded length."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK, "right")))
        lo, hi = starts[first], ends[last - 1]
        out[first:last] = range_hashes(_SYMBOLS[flat[lo:hi]], starts[first:last] - lo, ends[first:last] - lo)
        first = last
    return out


def byte_symbols(flat: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for every byte."""
    return _SYMBOLS[flat]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    span, low = 1, values
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def window_anchors(symbols: np.ndarray, offsets: np.ndarray, window: int, gram: int):
    """Winnows every row: each window of ``window`` symbols has the position of its least gram as anchor.

    The choice depends on the window's content alone, so equal windows have
    equal anchors. Neighbouring windows with one anchor form a run. Returns
    the runs' first and last window start, their anchors and the anchors' gram
    hashes, all as positions in ``symbols``.
    """
    none = np.zeros(0, np.int64)
    n = len(symbols)
    lengths = np.diff(offsets)
    if n < window or not (lengths >= window).any():
        return none, none, none, none.astype(np.uint64)
    at = np.arange(n - gram + 1, dtype=np.int64)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(symbols * powers(n), out=prefix[1:])
    grams = mix((prefix[gram:] - prefix[:-gram]) * powers(n, True)[:len(at)])
    bits = np.uint64(int(n).bit_length())
    order = ((grams >> bits) << bits) | at.astype(np.uint64)
    least = sliding_min(order, window - gram + 1)
    change = np.zeros(n + 1, np.int32)
    long_rows = lengths >= window
    np.add.at(change, offsets[:-1][long_rows], 1)
    np.add.at(change, offsets[1:][long_rows] - window + 1, -1)
    valid = np.cumsum(change[:len(least)]) > 0
    new = valid.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
    new[offsets[:-1][long_rows]] = True
    last = valid.copy()
    last[:-1] &= new[1:] | ~valid[1:]
    first = np.flatnonzero(new)
    anchors = (least[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return first, np.flatnonzero(last), anchors, grams[anchors]


def to_planes(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of integers, stored byte plane by byte plane, which compresses well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def from_planes(data: bytes, width: int) -> np.ndarray:
    """Unsigned integers written by :func:`to_planes`."""
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()
