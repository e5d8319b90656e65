"""Views of an Arrow text column as one flat byte array, for vectorised scans."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets between them.

    Null texts count as empty, so callers that must tell them apart check
    the column itself.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def row_blocks(offsets: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``most`` bytes together, or one longer text."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, int(offsets[i]) + most, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def word_bounds(is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True."""
    edge = np.diff(np.concatenate(([False], is_word, [False])).view(np.int8))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def row_words(is_word: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and rows of the runs of True, where runs also end at ``cuts``, the starts of the rows."""
    starts, ends = word_bounds(is_word)
    inner = cuts[(cuts > 0) & (cuts < len(is_word))]
    inner = np.unique(inner[is_word[inner] & is_word[inner - 1]])
    starts, ends = np.sort(np.concatenate((starts, inner))), np.sort(np.concatenate((ends, inner)))
    return starts, ends, np.searchsorted(cuts, starts, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


FACTOR = 0x9E3779B97F4A7C15
BYTE_HASHES = mix(np.arange(256, dtype=np.uint64) + np.uint64(FACTOR))


def gram_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """64-bit hash of each run of ``k`` consecutive values (len - k + 1 of them)."""
    if len(values) < k:
        return np.zeros(0, np.uint64)
    part, size = mix(values.astype(np.uint64) + np.uint64(FACTOR)), 1
    out, done = None, 0
    while True:
        if k & size:
            # Append this power-of-two run to what is already covered.
            n = len(values) - (done + size) + 1
            step = np.uint64(pow(FACTOR, size, 1 << 64))
            out = part[:n] if out is None else out[:n] * step + part[done:done + n]
            done += size
        if done == k:
            return mix(out)
        step = np.uint64(pow(FACTOR, size, 1 << 64))
        part = part[:-size] * step + part[size:]
        size *= 2


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte run [start, end), equal for equal content."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers = _powers(len(data) + 1)
    terms = BYTE_HASHES[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + np.uint64(FACTOR))
    terms *= powers[0][:len(data)]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * powers[1][starts] + (ends - starts).astype(np.uint64))


_TABLES: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of FACTOR and of its inverse modulo 2**64, kept between calls."""
    if not _TABLES or len(_TABLES[0]) < n:
        inverse = pow(FACTOR, -1, 1 << 64)
        tables = []
        for base in (FACTOR, inverse):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _TABLES[:] = tables
    return _TABLES[0], _TABLES[1]
