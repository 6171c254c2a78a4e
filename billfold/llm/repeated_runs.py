"""Find stretches of text that repeat themselves, such as menus or looping generated text.

A run is a longest stretch of words with some period: words that many places
apart are the same.  Runs are found with a dictionary of basic factors, which
names every string of 1, 2, 4, 8, ... words so that equal strings share a name.

A run with a period of at least ``size`` and under ``2 * size`` words holds a
string of ``size`` words that stands again one period later.  Places where such a
string stands that close together form arithmetic progressions.  Only distances
to the ends of progressions are proposed as periods: any other is a multiple of
a shorter one.  Proposals are extended to both sides by comparing names of ever
shorter strings.

Only strings that occur twice in a text are named at the next size, so ordinary
text is done after a few sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from billfold.llm.rows import OTHERS, carried
from billfold.llm.textarrays import covered, mix, split_words, text_chunks, word_fingerprints

#: Words that a run must have, besides two full periods.
MIN_WORDS = 12
_NONE = np.int32(-1)
#: Bytes whose words get their fingerprints together, as these take many times the memory of the bytes.
_BLOCK = 1 << 20


def _fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One fingerprint per word, a block of words at a time."""
    cuts = np.searchsorted(starts, np.arange(0, len(data) + _BLOCK, _BLOCK))
    found = [np.zeros(0, np.uint64)]
    for i, j in zip(cuts[:-1], cuts[1:]):
        if i < j:
            first = starts[i]
            found.append(word_fingerprints(data[first : ends[j - 1]], starts[i:j] - first, ends[i:j] - first))
    return np.concatenate(found)


def _named(keys: np.ndarray, places: np.ndarray, n_words: int) -> np.ndarray:
    """One name per place, the same for equal keys; none where a key occurs once."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    change = np.ones(len(keys), dtype=bool)
    change[1:] = ranked[1:] != ranked[:-1]
    group = np.cumsum(change) - 1
    repeated = np.bincount(group, minlength=1)[group] > 1
    names = np.full(n_words, _NONE)
    names[places[order[repeated]]] = group[repeated]
    return names


def _factor_names(words: np.ndarray) -> list[np.ndarray]:
    """Names of the strings of 1, 2, 4, ... words that start at each word, as long as any repeats."""
    names = [_named(words, np.arange(len(words)), len(words))]
    while True:
        size, last = 1 << (len(names) - 1), names[-1]
        places = np.flatnonzero(last[:-size] >= 0) if len(last) > size else np.zeros(0, np.int64)
        places = places[last[places + size] >= 0]
        keys = last[places].astype(np.int64) << 32 | last[places + size]
        following = _named(keys, places, len(words))
        if not (following >= 0).any():
            return names
        names.append(following)


def _proposals(names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances, from ``size`` to under twice that, at which the same string stands again."""
    places = np.flatnonzero(names >= 0)
    places = places[np.argsort(names[places], kind="stable")]
    if len(places) < 2:
        return places[:0], places[:0]
    gap = np.diff(places)
    gap[names[places[1:]] != names[places[:-1]]] = 0  # the last of its name
    gap = np.append(gap, 0)
    # For each occurrence, the last one that continues with the same gap.
    stops = np.flatnonzero(np.append(gap[1:] != gap[:-1], True))
    end = np.minimum(stops[np.searchsorted(stops, np.arange(len(gap)))] + 1, len(gap) - 1)

    found = []
    origin = np.flatnonzero(gap > 0)
    at = origin
    while len(origin):
        for following, fresh in ((at + 1, True), (end[at], False)):
            distance = places[following] - places[origin]
            near = (distance >= size) & (distance < 2 * size)
            if not fresh:
                near &= at != origin
            found.append((places[origin[near]], distance[near]))
        at = end[at]
        more = (gap[at] > 0) & (places[at] - places[origin] < 2 * size)
        origin, at = origin[more], at[more]
    place, distance = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((place, distance))
    place, distance = place[order], distance[order]
    fresh = np.ones(len(place), dtype=bool)  # neighbours with the same distance lie in the same run
    fresh[1:] = (np.diff(place) > 1) | (np.diff(distance) != 0)
    return place[fresh], distance[fresh]


def _extended(names: list[np.ndarray], place: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far to either side of ``place`` words equal those ``distance`` later: first, and one after the last."""
    n = len(names[0])
    first, last = place.copy(), place.copy()
    for level in range(len(names) - 1, -1, -1):
        size, name = 1 << level, names[level]
        a = np.minimum(last, n - 1)
        b = np.minimum(last + distance, n - 1)
        last += size * ((last + distance < n) & (name[a] >= 0) & (name[a] == name[b]))
        a = np.maximum(first - size, 0)
        b = a + distance
        first -= size * ((first >= size) & (name[a] >= 0) & (name[a] == name[b]))
    return first, last


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs among word fingerprints, by start, then period."""
    names = _factor_names(words)
    runs = []
    for level, name in enumerate(names):
        place, period = _proposals(name, 1 << level)
        first, last = _extended(names, place, period)
        length = last - first + period
        whole = length >= np.maximum(2 * period, min_words)
        runs.append(np.stack([first, period, length], axis=1)[whole])
    runs = np.unique(np.concatenate(runs), axis=0)
    return runs[:, 0], runs[:, 2], runs[:, 1]


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per input row: doc_id, n_words, runs, text, others.

    ``runs`` has the start, length and period of each run, in words, by start,
    then period.  A run has at least ``min_words`` words and two periods.
    ``text`` has the first period of each run and all words outside of runs,
    joined by single spaces.  Words are what stands between blanks and the
    controls from tab to carriage return, and are compared as they are.

    Null and empty texts have no runs and an empty text.  Repeated rows get equal
    results.  An empty table gives an empty table.  A text is handled as a whole,
    in memory that grows with its length alone.
    """
    docs = carried(docs, "doc_id", "text")
    types = dict(docs.dtypes)

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_chunks(batch, "text"):
                starts, ends, of_text = split_words(data, bounds)
                text = np.repeat(np.arange(end - row), np.diff(of_text))
                words = _fingerprints(data, starts, ends) ^ mix(text.astype(np.uint64), 1)
                first, length, period = find_runs(words, min_words)
                gone = covered(first + period, length - period, len(words))
                owner = text[first]
                offsets = np.searchsorted(owner, np.arange(end - row + 1)).astype(np.int32)
                fields = [pa.array(x, pa.int64()) for x in (first - of_text[owner], length, period)]
                runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(row, end - row),
                        pa.array(np.diff(of_text), pa.int64()),
                        runs,
                        _joined(data, end - row, starts[~gone], ends[~gone], text[~gone]),
                        batch.column(OTHERS).slice(row, end - row),
                    ],
                    ["doc_id", "n_words", "runs", "text", OTHERS],
                )

    runs = "array<struct<start: long, length: long, period: long>>"
    return docs.mapInArrow(
        collapsed, f"doc_id {types['doc_id']}, n_words long, runs {runs}, text string, {OTHERS} {types[OTHERS]}"
    )


def _joined(data: np.ndarray, n_texts: int, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> pa.Array:
    """The given words of each text, joined by single spaces.  Bytes stay as they are, also where they are no valid UTF-8."""
    followed = np.append(text[1:] == text[:-1], False) if len(text) else np.zeros(0, bool)
    data = data.copy()
    data[ends[followed]] = 0x20
    ends = ends + followed
    edges = np.stack([starts, ends], axis=1).ravel()
    stays = np.repeat(np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=len(data)))
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])[np.searchsorted(text, np.arange(n_texts + 1))].astype(np.int32)
    return pa.StringArray.from_buffers(n_texts, pa.py_buffer(offsets), pa.py_buffer(data[stays]))
