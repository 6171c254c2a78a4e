"""Whole texts as numpy arrays: words, rolling fingerprints and minimizers.

An Arrow batch of texts is one byte buffer with offsets.  The functions here
work on that buffer with vectorized passes, so a task handles a few megabytes
of text at a time and never a Python object per word.  Positions are always
relative to the chunk; ``bounds`` give the range of each text in it.

Fingerprints are polynomials modulo 2**64, mixed afterwards.  Where equality
must hold across a whole corpus, callers take two of them (128 bits).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
RANK_BITS = 14
_RANK_STEPS = {1: 0x85EBCA6B, 2: 0xC2B2AE35, 4: 0x27D4EB2F, 8: 0x165667B1, 16: 0x9E3779B1, 32: 0x2545F491}


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            m = len(self.up)
            self.up = np.concatenate([self.up, self.up * U64(pow(self.base, m, 2**64))])
            self.down = np.concatenate([self.down, self.down * U64(pow(self.inverse, m, 2**64))])
        return self.up[:n], self.down[:n]


_BYTES = Powers(0x9E3779B97F4A7C15)
_LANES = (Powers(0xD6E8FEB86659FD93), Powers(0xA0761D6478BD642F))


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scatter every input bit over the result (a bijection on 64 bits)."""
    x = x + U64((0x9E3779B97F4A7C15 * (salt + 1)) % 2**64)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def text_chunks(
    batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 17
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into chunks of whole texts: (first row, end row, bytes, bounds).

    A null text counts as empty.  A text longer than ``max_bytes`` gets a
    chunk of its own.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def prefix_sums(values: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values, dtype=U64, out=total[1:])
    return total


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Which bytes lie in an ASCII range."""
    return data - np.uint8(ord(first)) <= np.uint8(ord(last) - ord(first))


def fold_case(data: np.ndarray) -> np.ndarray:
    """ASCII letters in lower case."""
    return data + between(data, "A", "Z") * np.uint8(32)


def letters(data: np.ndarray) -> np.ndarray:
    """ASCII lower-case letters and digits, and every byte of other characters."""
    return between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)


def split_words(
    data: np.ndarray, bounds: np.ndarray, blank: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the range of words of each text.

    ``blank`` marks the bytes between words: by default blanks and the five
    ASCII controls from tab to carriage return.
    """
    if blank is None:
        blank = (data == 0x20) | between(data, "\t", "\r")
    start, end = ~blank, ~blank
    start[1:] &= blank[:-1]
    end[:-1] &= blank[1:]
    first = bounds[:-1][np.diff(bounds) > 0]
    last = bounds[1:][np.diff(bounds) > 0] - 1
    start[first] = ~blank[first]
    end[last] = ~blank[last]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, bounds)


def word_fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint per word, depending on its bytes only."""
    up, down = _BYTES.upto(len(data) + 1)
    total = prefix_sums((data.astype(U64) + U64(1)) * up[:-1])
    return mix((total[ends] - total[starts]) * down[starts])


def window_fingerprints(items: np.ndarray, length: int, lane: int = 0) -> np.ndarray:
    """Fingerprint of each run of ``length`` consecutive items."""
    if len(items) < length:
        return np.zeros(0, dtype=U64)
    up, down = _LANES[lane].upto(len(items))
    total = prefix_sums(items * up)
    return mix((total[length:] - total[:-length]) * down[: len(items) - length + 1], salt=lane)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, in log2(width) passes."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def byte_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """A pseudo-random rank for each string of ``length`` bytes; a power of two."""
    ranks = data.astype(np.uint32) * np.uint32(0x9E3779B1)
    ranks ^= ranks >> np.uint32(15)
    span = 1
    while span < length:
        ranks = ranks[:-span] * np.uint32(_RANK_STEPS[span]) + ranks[span:]
        span *= 2
    return (ranks * np.uint32(0x9E3779B1)) >> np.uint32(32 - RANK_BITS)


def minimizers(ranks: np.ndarray, width: int) -> np.ndarray:
    """Position of the lowest of each ``width`` consecutive ranks, leftmost on ties.

    Equal runs pick the same place in the run, wherever they stand.  Ranks have
    ``RANK_BITS`` bits.
    """
    if len(ranks) < width:
        return np.zeros(0, dtype=np.int64)
    kind, position_bits = (np.uint32, 32 - RANK_BITS) if len(ranks) <= 1 << (32 - RANK_BITS) else (U64, 64 - RANK_BITS)
    keys = (ranks.astype(kind) << kind(position_bits)) | np.arange(len(ranks), dtype=kind)
    return sliding_minimum(keys, width) & kind((1 << position_bits) - 1)


def changes(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before; the first always does."""
    change = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=change[1:])
    return change


def windows_inside(bounds: np.ndarray, n_items: int, length: int) -> np.ndarray:
    """Which starts of ``length`` consecutive items stay inside one text."""
    starts = max(n_items - length + 1, 0)
    inside = np.zeros(starts + 1, dtype=np.int64)
    long = np.flatnonzero(np.diff(bounds) >= length)
    np.add.at(inside, bounds[long], 1)
    np.add.at(inside, bounds[long + 1] - length + 1, -1)
    return np.cumsum(inside[:starts]) > 0


def covered(starts: np.ndarray, lengths: np.ndarray | int, n_items: int) -> np.ndarray:
    """Which of ``n_items`` items lie in at least one of the given runs."""
    change = np.zeros(n_items + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0
