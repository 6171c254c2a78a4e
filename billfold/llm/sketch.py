"""A count-min sketch of fingerprints, built by partitions and merged.

Each fingerprint has one cell in either half of the sketch.  Only "at least
twice" matters to the callers, so merged cells shrink to one bit each.  Two
occurrences of a fingerprint always set both of its bits: the sketch may
overestimate a count, never underestimate it.

The sketch has a fixed size (``n_bytes``), so what the driver assembles and
broadcasts doesn't grow with the corpus.  Beyond about four fingerprints per
byte it passes more and more fingerprints that occur once.  Callers count
exactly afterwards, so results don't depend on the size, only costs do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.llm.textarrays import U64, text_chunks

_BLOCK_BITS = 20


def _cells(fingerprints: np.ndarray, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    half = U64(n_bytes * 4)
    return fingerprints % half, (fingerprints >> U64(20)) % half + half


def occurs_twice(sketch: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """False only for fingerprints that occur once in the sketched corpus."""
    first, second = _cells(fingerprints, len(sketch))
    bits = (sketch[cell >> U64(3)] >> (cell & U64(7)).astype(np.uint8) for cell in (first, second))
    return (next(bits) & next(bits) & 1).astype(bool)


def filter_of(keys: DataFrame, n_bytes: int = 8 << 20) -> Broadcast:
    """Broadcast a filter of fixed size that passes every hash in ``keys`` (column key) and few others."""
    bit = F.pmod("key", F.lit(8 * n_bytes))
    filled = keys.select(F.floor(bit / 8).alias("byte"), F.expr(f"shiftleft(1, cast(pmod(key, {8 * n_bytes}) % 8 as int))").alias("bit"))
    bits = np.zeros(n_bytes, dtype=np.uint8)
    for row in filled.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        bits[row.byte] = row.bits
    return keys.sparkSession.sparkContext.broadcast(bits)


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which signed 64-bit hashes the filter passes."""
    place = keys % np.int64(8 * len(bits))
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def sketch_repeats(
    docs: DataFrame,
    column: str,
    fingerprints: Callable[[np.ndarray, np.ndarray], np.ndarray],
    n_bytes: int,
) -> Broadcast:
    """Sketch ``fingerprints(bytes, bounds)`` of all texts; broadcast the bits "twice or more"."""

    def partition_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprints(data, bounds) for _, _, data, bounds in text_chunks(batch, column)]
            if not found:
                continue
            cells = np.concatenate(_cells(np.concatenate(found), n_bytes))
            cells.sort()
            thrice = np.zeros(len(cells), dtype=bool)
            thrice[2:] = cells[2:] == cells[:-2]
            cells = cells[~thrice]
            blocks = (cells >> U64(_BLOCK_BITS)).astype(np.int32)
            cuts = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
            low = cells.astype(np.uint16)
            high = ((cells >> U64(16)) & U64((1 << (_BLOCK_BITS - 16)) - 1)).astype(np.uint8)
            pieces = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch(
                {
                    "block": pa.array(blocks[cuts[:-1]], pa.int32()),
                    "low": pa.array([low[p].tobytes() for p in pieces], pa.binary()),
                    "high": pa.array([high[p].tobytes() for p in pieces], pa.binary()),
                }
            )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, low, high in zip(*(batch.column(i) for i in range(3))):
                state = counts.setdefault(block.as_py(), np.zeros(1 << _BLOCK_BITS, dtype=np.uint8))
                cells = np.frombuffer(high.as_buffer(), np.uint8).astype(np.uint32) << 16
                cells |= np.frombuffer(low.as_buffer(), np.uint16)
                again = cells[1:][cells[1:] == cells[:-1]]
                state[cells] = np.minimum(state[cells] + 1, 2)
                state[again] = 2
        for block, state in counts.items():
            bits = np.packbits(state > 1, bitorder="little").tobytes()
            yield pa.record_batch({"block": pa.array([block], pa.int32()), "bits": pa.array([bits], pa.binary())})

    blocks = (
        docs.select(column)
        .mapInArrow(partition_cells, "block int, low binary, high binary")
        .repartition("block")
        .mapInArrow(merged, "block int, bits binary")
    )
    sketch = np.zeros(max(n_bytes, 1 << (_BLOCK_BITS - 3)), dtype=np.uint8)
    for row in blocks.toLocalIterator():
        at = row.block << (_BLOCK_BITS - 3)
        part = np.frombuffer(row.bits, np.uint8)[: len(sketch) - at]
        sketch[at : at + len(part)] = part
    return docs.sparkSession.sparkContext.broadcast(sketch[:n_bytes])
