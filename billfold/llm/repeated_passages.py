"""Remove passages of words that already stand earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document.  Every word covered
by a window whose word sequence also starts earlier (in a document with a
smaller id, or earlier in the same document) is removed; the first occurrence
stays.  Windows are judged on the input, not on what is left of it.

Three passes over the texts:

1. Each partition sketches its windows with a count-min sketch; the merged
   sketch overestimates how often a window occurs.  Neighbouring windows share
   one entry: the smallest fingerprint among the shingles that a window holds.
   Equal windows have equal smallest shingles, so a window that occurs twice
   is never estimated to occur once.
2. Only windows estimated to repeat are grouped exactly, by 128-bit
   fingerprint, to find the document that owns each (the smallest id).  The
   grouping combines before its shuffle, so a passage that stands in a third
   of all documents costs one row per partition.
3. Owners are joined back by document.  Whatever repeats and isn't owned goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.llm.rows import OTHERS, carried
from billfold.llm.sketch import occurs_twice, sketch_repeats
from billfold.llm.textarrays import (
    RANK_BITS,
    U64,
    changes,
    covered,
    minimizers,
    mix,
    split_words,
    text_chunks,
    window_fingerprints,
    windows_inside,
    word_fingerprints,
)

WINDOW = 20
SKETCH_BYTES = 32 << 20
_LAST_ID = 2**63 - 1


class _Windows:
    """The windows of a chunk of texts; ``anchor`` is each window's smallest shingle."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, window: int):
        shingle = max(1, 2 * window // 5)
        self.starts, self.ends, self.bounds = split_words(data, bounds)
        self.words = word_fingerprints(data, self.starts, self.ends)
        self.shingles = window_fingerprints(self.words, shingle)
        self.anchor = minimizers(self.shingles >> U64(64 - RANK_BITS), window - shingle + 1)
        self.inside = windows_inside(self.bounds, len(self.words), window)

    def sketched(self) -> np.ndarray:
        anchors = self.anchor[self.inside]
        return self.shingles[anchors[changes(anchors)]]

    def repeated(self, sketch: np.ndarray) -> np.ndarray:
        """Starts of the windows that the sketch estimates to repeat."""
        starts = np.flatnonzero(self.inside)
        anchors = self.anchor[starts]
        change = changes(anchors)
        twice = occurs_twice(sketch, self.shingles[anchors[change]])
        return starts[twice[np.cumsum(change) - 1]] if len(starts) else starts


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, sketch_bytes: int = SKETCH_BYTES
) -> DataFrame:
    """One row per input row: doc_id, text (what is kept), n_words, n_removed, others.

    ``others`` is a struct of the table's remaining columns.  A removed word
    takes the white space after it along; untouched texts stay byte for byte.

    A null text stays null and has no words.  A null id counts as the largest.
    Rows that share an id count as one document that stands several times:
    each keeps what the id owns.  An empty table gives an empty table.
    """
    docs = carried(docs, "doc_id", "text").withColumn("key", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)))
    sketch = sketch_repeats(docs, "text", lambda data, bounds: _Windows(data, bounds, window).sketched(), sketch_bytes)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for row, _, data, bounds in text_chunks(batch, "text"):
                found = _Windows(data, bounds, window)
                starts = found.repeated(sketch.value)
                doc = np.searchsorted(found.bounds, starts, side="right") - 1 + row
                prints = [window_fingerprints(found.words, window, lane)[starts].view(np.int64) for lane in (0, 1)]
                yield pa.record_batch([pa.array(x) for x in (*prints, keys[doc])], ["f0", "f1", "key"])

    owned = (
        docs.select("key", "text")
        .mapInArrow(candidates, "f0 long, f1 long, key long")
        .groupBy("f0", "f1")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .agg(F.collect_list("f0").alias("owned"))
    )

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("owned")
            prints = lists.flatten().to_numpy().view(np.uint64)
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            upto = np.concatenate([[0], np.cumsum(sizes)])
            parts = []
            for row, end, data, bounds in text_chunks(batch, "text"):
                found = _Windows(data, bounds, window)
                starts = found.repeated(sketch.value)
                doc = np.searchsorted(found.bounds, starts, side="right") - 1
                here = _in_document(window_fingerprints(found.words, window)[starts], doc)
                owns = _in_document(prints[upto[row] : upto[end]], np.repeat(np.arange(end - row), sizes[row:end]))
                _, first = np.unique(here, return_index=True)
                stays = np.zeros(len(starts), dtype=bool)
                stays[first] = np.isin(here[first], owns)
                gone = covered(starts[~stays], window, len(found.words))
                parts.append(_without(data, bounds, found, gone))
            texts, n_words, n_removed = (
                pa.concat_arrays([p[i] for p in parts]) for i in range(3)
            )
            texts = pc.if_else(batch.column("text").is_null(), pa.scalar(None, pa.string()), texts)
            yield pa.record_batch(
                [batch.column("doc_id"), texts, n_words, n_removed, batch.column(OTHERS)],
                ["doc_id", "text", "n_words", "n_removed", OTHERS],
            )

    types = dict(docs.dtypes)
    return docs.join(owned, "key", "left").select("doc_id", "text", "owned", OTHERS).mapInArrow(
        kept,
        f"doc_id {types['doc_id']}, text string, n_words long, n_removed long, {OTHERS} {types[OTHERS]}",
    )


def _in_document(prints: np.ndarray, doc: np.ndarray) -> np.ndarray:
    return mix(prints) ^ mix(doc.astype(np.uint64), 1)


def _without(data: np.ndarray, bounds: np.ndarray, found: _Windows, gone: np.ndarray) -> tuple[pa.Array, ...]:
    """Kept texts, and how many words each text had and lost."""
    doc_end = np.repeat(bounds[1:], np.diff(found.bounds))
    until = np.minimum(np.append(found.starts[1:], len(data)), doc_end)
    stays = ~covered(found.starts[gone], (until - found.starts)[gone], len(data))
    offsets = np.concatenate([[0], np.cumsum(stays)])[bounds].astype(np.int32)
    texts = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(data[stays]))
    lost = np.concatenate([[0], np.cumsum(gone)])[found.bounds]
    return texts, pa.array(np.diff(found.bounds), pa.int64()), pa.array(np.diff(lost), pa.int64())
