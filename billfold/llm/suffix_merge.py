"""Sorted runs of fixed-width records: front coding, and a merge that knows prefixes.

A run is a matrix of bytes whose rows ascend.  Front coding stores, for each
row, how many bytes it shares with the row before and only the bytes after
that.  ``merge_runs`` combines runs with a tournament tree of losers in which
every loser remembers the prefix that it shares with the last winner, so two
records are only compared beyond the prefix they are known to share.
"""

from __future__ import annotations

import numpy as np


def shared_prefixes(rows: np.ndarray) -> np.ndarray:
    """Bytes that each row shares with the row before; the first row shares none."""
    shared = np.zeros(len(rows), dtype=np.uint8)
    if len(rows) > 1:
        differs = rows[1:] != rows[:-1]
        shared[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    return shared


def front_code(rows: np.ndarray, shared: np.ndarray) -> bytes:
    """The bytes of each row after its shared prefix."""
    return rows[np.arange(rows.shape[1]) >= shared[:, None]].tobytes()


def front_decode(shared: np.ndarray, rest: bytes, width: int) -> np.ndarray:
    stored = np.arange(width) >= shared[:, None]
    rows = np.zeros((len(shared), width), dtype=np.uint8)
    rows[stored] = np.frombuffer(rest, np.uint8)
    columns = np.ascontiguousarray(rows.T)
    number = np.arange(len(shared), dtype=np.int32)
    for column in range(int(shared.max(initial=0))):
        source = np.maximum.accumulate(np.where(shared <= column, number, 0))
        columns[column] = columns[column][source]
    return np.ascontiguousarray(columns.T)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs of (rows, shared prefixes).

    Returns the merged order, as positions in the concatenated runs, and the
    prefix that each record shares with the one before it in that order.
    """
    width = runs[0][0].shape[1]
    size = 1 << max(len(runs) - 1, 0).bit_length()
    blobs = [rows.tobytes() for rows, _ in runs]
    prefixes = [shared.tolist() for _, shared in runs]
    lengths = [len(p) for p in prefixes] + [0] * (size - len(runs))
    offsets = np.concatenate([[0], np.cumsum(lengths)]).tolist()
    at = [0] * size
    current = [blob[:width] for blob in blobs] + [b""] * (size - len(runs))
    # Prefix shared with the last winner; -1 marks an exhausted run, which always loses.
    known = [0 if n else -1 for n in lengths]
    losers = [0] * size

    def beats(a: int, b: int) -> bool:
        """Whether run a's record comes first; the loser learns what it shares with the winner."""
        k = known[a]
        if k != known[b]:
            return k > known[b]
        if k < 0:
            return True
        x, y = int.from_bytes(current[a][k:]), int.from_bytes(current[b][k:])
        shared = width - ((x ^ y).bit_length() + 7) // 8
        if x <= y:
            known[b] = shared
            return True
        known[a] = shared
        return False

    winners = list(range(size))
    while len(winners) > 1:
        level = len(winners) // 2
        for i in range(level):
            a, b = winners[2 * i], winners[2 * i + 1]
            won = beats(a, b)
            losers[level + i], winners[i] = (b, a) if won else (a, b)
        del winners[level:]
    best = winners[0]

    total = sum(lengths)
    order, shared_before = [0] * total, [0] * total
    for out in range(total):
        i = at[best]
        order[out], shared_before[out] = offsets[best] + i, known[best]
        at[best] = i = i + 1
        if i < lengths[best]:
            current[best] = blobs[best][i * width : (i + 1) * width]
            known[best] = prefixes[best][i]
        else:
            known[best] = -1
        node = (best + size) >> 1
        k = known[best]
        while node:
            other = losers[node]
            shared = known[other]
            if shared > k or shared == k and not beats(best, other):
                losers[node], best = best, other
                k = known[best]
            node >>= 1
    return np.array(order, dtype=np.int64), np.array(shared_before, dtype=np.uint8)
