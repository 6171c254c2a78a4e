"""Remove byte strings that already stand in an earlier document, by sorting suffixes.

A window is ``MATCH`` consecutive bytes of one document.  Every byte covered by
a window that also starts in a document with a smaller id is removed; windows
are judged on the input, not on what is left of it.

Sorting every suffix of a corpus would move dozens of times its size.  Here
only anchored suffixes are sorted: each window is represented by the smallest
fingerprint among its 16-byte strings, and neighbouring windows that share this
anchor make one record: the bytes from the anchor on, then the bytes before it,
backwards.  Equal windows have equal anchors, so no match is lost.  A count-min
sketch first drops anchors that occur once.

1. Each task sorts the records of a few megabytes of text, drops repeats,
   front-codes the sorted run and cuts it at common splitters.
2. Runs meet by key range and are merged with a loser tree that never compares
   a known prefix again.  The prefixes that the merge returns show which records
   are equal and which share only their anchor.  The smallest document owns
   each window.  A string that stands in a third of all documents costs one
   record per run.
3. Owners are joined back by document.  Whatever repeats and isn't owned goes.

There are as many key ranges as the corpus needs, so a merge stays the same size.  Amid different
text, a frequent 16-byte string makes records that no range could hold.  The windows of such
records are reduced to their smallest owners by fingerprint instead: first in each run,
then spread over as many groups as there are ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.llm.rows import OTHERS, carried
from billfold.llm.sketch import occurs_twice, sketch_repeats
from billfold.llm.suffix_merge import front_code, front_decode, merge_runs, shared_prefixes
from billfold.llm.textarrays import (
    U64,
    byte_ranks,
    changes,
    covered,
    minimizers,
    mix,
    text_chunks,
)

MATCH = 50
SKETCH_BYTES = 32 << 20
_GRAM = 16
_PAD = 0xFF  # never part of UTF-8
_RUN_RECORDS = 200_000
_SPLITTER_TEXTS = 2_000
#: Bytes of text for each key range.
_RANGE_BYTES = 16 << 20
_LAST_ID = 2**63 - 1


class _Anchored:
    """The windows of a chunk of texts, in runs that share an anchor.

    ``most`` and ``least`` say how many bytes the first and the last window of
    a run have before their anchor.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, match: int):
        self.data, self.bounds, self.match = data, bounds, match
        anchors = minimizers(byte_ranks(data, _GRAM), match - _GRAM + 1)
        first = changes(anchors)
        outside = bounds[1:, None] - np.arange(1, match)  # windows that would leave their text
        outside = np.maximum(outside, bounds[:-1, None])
        outside = np.unique(outside[outside < len(anchors)])
        first[outside] = False
        first[bounds[:-1][np.diff(bounds) >= match]] = True
        starts = np.flatnonzero(first)
        self.anchor = anchors[starts].astype(np.int64)
        self.most = self.anchor - starts
        text_end = bounds[np.searchsorted(bounds, starts, side="right")]
        last = np.minimum(np.append(starts[1:], len(data)), text_end - match + 1) - 1
        self.least = self.anchor - last

    def prints(self) -> np.ndarray:
        """A fingerprint of the bytes at each anchor."""
        grams = self.data[self.anchor[:, None] + np.arange(_GRAM)].view(U64)
        return mix(mix(grams[:, 0]) ^ grams[:, 1])

    def select(self, chosen: np.ndarray) -> None:
        self.anchor, self.most, self.least = self.anchor[chosen], self.most[chosen], self.least[chosen]

    def records(self) -> np.ndarray:
        """Fixed-width rows: bytes from the anchor on, then those before it, backwards."""
        right, left = np.arange(self.match), np.arange(self.match - _GRAM)
        last = len(self.data) - 1
        after = self.data[np.minimum(self.anchor[:, None] + right, last)]
        after[right >= (self.match - self.least)[:, None]] = _PAD
        before = self.data[np.maximum(self.anchor[:, None] - 1 - left, 0)]
        before[left >= self.most[:, None]] = _PAD
        return np.hstack([after, before])


def _weights(n: int, salt: int) -> np.ndarray:
    return mix(np.arange(n, dtype=U64), salt) | U64(1)


def _heads(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows[:, :_GRAM]).view(f"S{_GRAM}").ravel()


@dataclass
class _Ranges:
    """Where to cut sorted records, and the heads that are too frequent for any range."""

    splitters: np.ndarray
    frequent: np.ndarray
    number: int


def _record_keys(rows: np.ndarray) -> np.ndarray:
    weights = _weights(rows.shape[1], 5)
    key = np.zeros(len(rows), dtype=U64)
    for column in range(rows.shape[1]):
        key += rows[:, column] * weights[column]
    return mix(key)


def remove_repeated_bytes(docs: DataFrame, match: int = MATCH, sketch_bytes: int = SKETCH_BYTES) -> DataFrame:
    """One row per input row: doc_id, kept (binary), n_bytes, n_removed, n_spans, others.

    ``others`` is a struct of the table's remaining columns.  ``kept`` is binary
    since a match may end inside a character.

    A null text counts as empty.  A null id counts as the largest.  Rows that
    share an id count as one document and never remove each other's bytes.
    An empty table gives an empty table.
    """
    if not _GRAM < match <= _GRAM + 62:
        raise ValueError(f"match must be {_GRAM + 1} to {_GRAM + 62} bytes, got {match}")
    docs = carried(docs, "doc_id", "text").withColumn("key", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)))
    spark = docs.sparkSession

    def anchors(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return _Anchored(data, bounds, match).prints()

    sketch = sketch_repeats(docs, "text", anchors, sketch_bytes)
    ranges = spark.sparkContext.broadcast(_ranges(docs, match))

    def candidates(data: np.ndarray, bounds: np.ndarray) -> _Anchored:
        found = _Anchored(data, bounds, match)
        found.select(occurs_twice(sketch.value, found.prints()))
        return found

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, owners, held = [], [], 0
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for row, _, data, bounds in text_chunks(batch, "text"):
                found = candidates(data, bounds)
                rows.append(found.records())
                owners.append(keys[row + np.searchsorted(bounds, found.anchor, side="right") - 1])
                held += len(rows[-1])
                if held >= _RUN_RECORDS:
                    yield from _run(np.concatenate(rows), np.concatenate(owners), ranges.value, match)
                    rows, owners, held = [], [], 0
        if held:
            yield from _run(np.concatenate(rows), np.concatenate(owners), ranges.value, match)

    width = 2 * match - _GRAM

    def merged(key: tuple, runs: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            prints = np.concatenate([np.frombuffer(x.as_buffer(), U64).reshape(-1, 2) for x in runs.column("rest")])
            owners = np.concatenate([np.frombuffer(o.as_buffer(), np.int64) for o in runs.column("owners")])
            prints, owners = _least_owners(prints, owners)
            return pa.table([*(pa.array(np.ascontiguousarray(x).view(np.int64)) for x in prints.T), owners], ["record", "windows", "key"])
        decoded = []
        for shared, rest in zip(runs.column("shared"), runs.column("rest")):
            shared = np.frombuffer(shared.as_buffer(), np.uint8)
            decoded.append((front_decode(shared, rest.as_buffer(), width), shared))
        owners = np.concatenate([np.frombuffer(o.as_buffer(), np.int64) for o in runs.column("owners")])
        order, shared = merge_runs(decoded)
        rows = np.concatenate([r for r, _ in decoded])[order]
        new = np.flatnonzero((shared < width) | (np.arange(len(shared)) == 0))
        owners = np.minimum.reduceat(owners[order], new)
        rows, shared = rows[new], shared[new]
        return pa.table([_record_keys(rows).view(np.int64), _owned_windows(rows, shared, owners, match), owners], ["record", "windows", "key"])

    owned = (
        docs.select("key", "text")
        .mapInArrow(sorted_runs, "bucket int, shared binary, rest binary, owners binary")
        .groupBy("bucket")
        .applyInArrow(merged, "record long, windows long, key long")
        .groupBy("key")
        .agg(F.collect_list("record").alias("records"), F.collect_list("windows").alias("windows"))
    )

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = batch.column("records")
            sizes = records.value_lengths().fill_null(0).to_numpy()
            upto = np.concatenate([[0], np.cumsum(sizes)])
            records = records.flatten().to_numpy().view(U64)
            windows = batch.column("windows").flatten().to_numpy().view(U64)
            parts = []
            for row, end, data, bounds in text_chunks(batch, "text"):
                found = candidates(data, bounds)
                owner = np.repeat(np.arange(end - row, dtype=U64), sizes[row:end])
                keys = mix(records[upto[row] : upto[end]]) ^ mix(owner, 1)
                gone = _covered_by_others(found, keys, windows[upto[row] : upto[end]], ranges.value.frequent)
                parts.append(_without(data, bounds, gone))
            columns = [pa.concat_arrays([p[i] for p in parts]) for i in range(4)]
            yield pa.record_batch(
                [batch.column("doc_id"), *columns, batch.column(OTHERS)],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", OTHERS],
            )

    types = dict(docs.dtypes)
    return docs.join(owned, "key", "left").select("doc_id", "text", "records", "windows", OTHERS).mapInArrow(
        kept,
        f"doc_id {types['doc_id']}, kept binary, n_bytes long, n_removed long, n_spans long, {OTHERS} {types[OTHERS]}",
    )


def _ranges(docs: DataFrame, match: int) -> _Ranges:
    """Cut the key space evenly at anchors of a few sampled texts.

    That only balances the merge: results don't depend on the sample.  What the driver gathers is a
    few bytes for each range.
    """
    size = docs.agg(F.count("*").alias("texts"), F.sum(F.octet_length("text")).alias("bytes")).first()
    number = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-(size.bytes or 0) // _RANGE_BYTES))
    share = min(1.0, max(_SPLITTER_TEXTS, 4 * number) / max(size.texts, 1))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in text_chunks(batch, "text"):
                found = _Anchored(data, bounds, match)
                found.select(slice(None, None, 16))
                heads = np.ascontiguousarray(found.records()[:, :_GRAM])
                yield pa.record_batch([pa.array([h.tobytes() for h in heads], pa.binary())], ["head"])

    heads = docs.select("text").sample(share, seed=1).mapInArrow(sampled, "head binary").toPandas()["head"]
    heads = np.sort(np.array([bytes(h) for h in heads], dtype=f"S{_GRAM}"))
    if not len(heads):
        return _Ranges(heads, heads, number)
    cuts, times = np.unique(heads[np.linspace(0, len(heads) - 1, number + 1)[1:-1].astype(int)], return_counts=True)
    return _Ranges(cuts, cuts[times > 1], number)


def _least_owners(prints: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows (two fingerprints each) with their smallest owner."""
    order = np.lexsort((prints[:, 1], prints[:, 0]))
    prints = prints[order]
    new = np.ones(len(prints), dtype=bool)
    new[1:] = (prints[1:] != prints[:-1]).any(axis=1)
    new = np.flatnonzero(new)
    return prints[new], np.minimum.reduceat(owners[order], new)


def _window_prints(rows: np.ndarray, match: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of some records: the record, the bytes before the anchor, and two fingerprints."""
    after, before = rows[:, :match], rows[:, match:]
    n_right, n_left = (after != _PAD).sum(axis=1), (before != _PAD).sum(axis=1)
    sums = [
        [np.cumsum((x + U64(1)) * _weights(x.shape[1], salt + side), axis=1, dtype=U64) for side, x in enumerate((after, before))]
        for salt in (8, 10)
    ]
    record, backs, prints = [], [], []
    for back in range(match - _GRAM + 1):
        has = np.flatnonzero((back <= n_left) & (match - back <= n_right))
        record.append(has)
        backs.append(np.full(len(has), back))
        found = [right[has, match - back - 1] + (mix(left[has, back - 1], 1) if back else U64(0)) for right, left in sums]
        prints.append(np.stack([mix(x) for x in found], axis=1))
    return np.concatenate(record), np.concatenate(backs), np.concatenate(prints)


def _run(rows: np.ndarray, owners: np.ndarray, ranges: _Ranges, match: int) -> Iterator[pa.RecordBatch]:
    """Reduce one run: records in order, and the windows of those with a frequent head."""
    frequent = np.isin(_heads(rows), ranges.frequent)
    if not frequent.all():
        yield _sorted_run(rows[~frequent], owners[~frequent], ranges.splitters)
    if frequent.any():
        record, _, prints = _window_prints(rows[frequent], match)
        prints, owners = _least_owners(prints, owners[frequent][record])
        group = (prints[:, 1] % U64(ranges.number)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        groups, first = np.unique(group[order], return_index=True)
        parts = np.split(order, first[1:])
        columns = [
            pa.array(-1 - groups, pa.int32()),
            pa.array([b""] * len(parts), pa.binary()),
            pa.array([prints[p].tobytes() for p in parts], pa.binary()),
            pa.array([owners[p].tobytes() for p in parts], pa.binary()),
        ]
        yield pa.record_batch(columns, ["bucket", "shared", "rest", "owners"])


def _sorted_run(rows: np.ndarray, owners: np.ndarray, splitters: np.ndarray) -> pa.RecordBatch:
    """Sort records, keep the smallest owner of equal ones, and cut the run at the splitters."""
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")
    rows = rows[order]
    shared = shared_prefixes(rows)
    new = np.flatnonzero((shared < rows.shape[1]) | (np.arange(len(rows)) == 0))
    owners = np.minimum.reduceat(owners[order], new)
    rows, shared = rows[new], shared[new]
    cuts = np.concatenate([[0], np.searchsorted(_heads(rows), splitters), [len(rows)]])
    parts = [(b, slice(i, j)) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
    shared[[p.start for _, p in parts]] = 0
    return pa.record_batch(
        [
            pa.array([b for b, _ in parts], pa.int32()),
            pa.array([shared[p].tobytes() for _, p in parts], pa.binary()),
            pa.array([front_code(rows[p], shared[p]) for _, p in parts], pa.binary()),
            pa.array([owners[p].tobytes() for _, p in parts], pa.binary()),
        ],
        ["bucket", "shared", "rest", "owners"],
    )


def _owned_windows(rows: np.ndarray, shared: np.ndarray, owners: np.ndarray, match: int) -> np.ndarray:
    """For each distinct record, a bit for each window that its owner owns.

    Bit b stands for the window with b bytes before the anchor.  Records with
    an anchor of their own are owned whole.  Others may share some windows with
    records of smaller documents, which are then the owners of those.
    """
    owned = np.full(len(rows), -1, dtype=np.int64)
    group = np.cumsum(shared < _GRAM)
    several = np.flatnonzero(np.bincount(group)[group] > 1)
    if not len(several):
        return owned
    rows, group, owners = rows[several], group[several], owners[several]
    after, before = rows[:, :match], rows[:, match:]
    right = np.cumsum((after + U64(1)) * _weights(match, 6), axis=1, dtype=U64)
    left = np.cumsum((before + U64(1)) * _weights(match - _GRAM, 7), axis=1, dtype=U64)
    n_right, n_left = (after != _PAD).sum(axis=1), (before != _PAD).sum(axis=1)
    anchor = mix(group.astype(U64), 2)
    bits = np.zeros(len(rows), dtype=U64)
    for back in range(match - _GRAM + 1):
        has = np.flatnonzero((back <= n_left) & (match - back <= n_right))
        if not len(has):
            continue
        window = right[has, match - back - 1] ^ anchor[has]
        if back:
            window += mix(left[has, back - 1], 1)
        window = mix(window)
        order = np.argsort(window)
        first = np.flatnonzero(changes(window[order]))
        least = np.minimum.reduceat(owners[has[order]], first)
        least = np.repeat(least, np.diff(np.append(first, len(has))))
        mine = has[order][owners[has[order]] == least]
        bits[mine] |= U64(1 << back)
    owned[several] = bits.view(np.int64)
    return owned


def _covered_by_others(found: _Anchored, keys: np.ndarray, windows: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Which bytes lie in a candidate window that the document doesn't own."""
    doc = np.searchsorted(found.bounds, found.anchor, side="right") - 1
    own = np.zeros(len(doc), dtype=U64)
    if len(keys) and len(doc):
        order, rows = np.argsort(keys), found.records()

        def owned(prints: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            here = mix(prints) ^ mix(doc.astype(U64), 1)
            place = order[np.minimum(np.searchsorted(keys, here, sorter=order), len(keys) - 1)]
            return keys[place] == here, windows[place]

        known, bits = owned(_record_keys(rows), doc)
        own = np.where(known, bits, U64(0))
        often = np.flatnonzero(np.isin(_heads(rows), frequent))
        if len(often):
            own[often] = 0
            record, back, prints = _window_prints(rows[often], found.match)
            known, second = owned(prints[:, 0], doc[often][record])
            known &= second == prints[:, 1]
            np.bitwise_or.at(own, often[record[known]], U64(1) << back[known].astype(U64))
    count = found.most - found.least + 1
    back = np.repeat(found.most, count) - (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
    lost = (np.repeat(own, count) >> back.astype(U64)) & U64(1) == 0
    return covered((np.repeat(found.anchor, count) - back)[lost], found.match, len(found.data))


def _without(data: np.ndarray, bounds: np.ndarray, gone: np.ndarray) -> tuple[pa.Array, ...]:
    """Kept bytes, and how many bytes each text had, lost, and in how many spans."""
    offsets = np.concatenate([[0], np.cumsum(~gone)])[bounds].astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[~gone])])
    starts = gone.copy()
    starts[1:] &= ~gone[:-1]
    inner = bounds[:-1][np.diff(bounds) > 0]
    starts[inner] = gone[inner]
    per_text = (np.diff(np.concatenate([[0], np.cumsum(x)])[bounds]) for x in (gone, starts))
    return kept, pa.array(np.diff(bounds), pa.int64()), *(pa.array(x, pa.int64()) for x in per_text)
