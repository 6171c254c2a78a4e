"""Find benchmark passages in training texts, also where some words were replaced.

A seed is the fingerprint of twelve consecutive words of which a fixed mask
skips four.  Three masks skip different places, so any single replaced word,
and any two or more that lie three apart, leave at least one seed unharmed.
Items of under 23 words have shorter seeds of five words.  Their masks are chosen
so that any replaced words, up to one in five, leave a seed.
Items of under five words have one seed, and so has a text that short: all of it.

A small filter of the benchmark's seeds passes over the corpus.  Texts that hold any
are kept as word fingerprints; nothing else is read or moved again.  Joining the seeds
tells how items and texts line up.  There, the longest stretch with at most one replaced word in
five is measured.  An item also counts if it is there as a whole, however short that is.

Items often share passages, such as instructions.  A seed is first compared for one of its items
only.  All others follow just where that finds no overlap.  So texts that share one
passage with many items don't meet every one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.llm.rows import carried
from billfold.llm.sketch import filter_of, passes
from billfold.llm.textarrays import (
    U64,
    fold_case,
    letters,
    mix,
    split_words,
    text_chunks,
    windows_inside,
    word_fingerprints,
)
from billfold.storage import new_run_dir, write_parquet

MASKS = ("110110110110", "101101101101", "011011011011")
SHORT_MASKS = ("11111", "111011", "110100011")
#: Items of fewer words have the short masks.
LONG_ITEM = 23
#: Shorter items must be copied without any change: one other word may turn their meaning.
EXACT_BELOW = 10
#: Words that a stretch must have to count as an overlap, unless it is a whole item.
MIN_WORDS = 15
_REPLACED = -4  # against +1 for an equal word: at most one in five


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = fold_case(data)
    starts, ends, words = split_words(data, bounds, ~letters(data))
    return word_fingerprints(data, starts, ends), words


def _seeds(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of all masks, the word at which each starts, and whether its mask is a short one."""
    seeds, places = [], []
    for number, mask in enumerate(MASKS + SHORT_MASKS):
        starts = np.flatnonzero(windows_inside(bounds, len(words), len(mask)))
        seed = np.zeros(len(starts), dtype=U64)
        for place in (i for i, used in enumerate(mask) if used == "1"):
            seed = (seed + words[starts + place]) * U64(0x9E3779B97F4A7C15)
        seeds.append(mix(seed, number))
        places.append(starts)
    short = np.repeat(np.arange(len(seeds)) >= len(MASKS), [len(x) for x in seeds])
    return np.concatenate(seeds), np.concatenate(places), short


def _whole_texts(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One seed for each text that is too short for a mask, and where it starts."""
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < len(SHORT_MASKS[0])))
    seeds = [mix(np.array([hash(tuple(words[bounds[i] : bounds[i + 1]].tolist())) % 2**64], dtype=U64), 99)[0] for i in short]
    return np.array(seeds, dtype=U64), bounds[short]


def _all_seeds(words: np.ndarray, bounds: np.ndarray, kept) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The seeds for which ``kept(seeds, texts, short)`` is true, with their text and place in it, by text."""
    seeds, starts, short = _seeds(words, bounds)
    whole, whole_starts = _whole_texts(words, bounds)
    seeds, starts = np.concatenate([seeds, whole]), np.concatenate([starts, whole_starts]).astype(np.int64)
    short = np.concatenate([short, np.ones(len(whole), bool)])
    text = np.searchsorted(bounds, starts, side="right") - 1
    chosen = np.flatnonzero(kept(seeds, text, short))
    chosen = chosen[np.argsort(text[chosen], kind="stable")]
    return seeds[chosen].view(np.int64), text[chosen], starts[chosen] - bounds[text[chosen]]


def _with_words(batches: Iterator[pa.RecordBatch], key: str, listed=None) -> Iterator[pa.RecordBatch]:
    """Word fingerprints and seeds of benchmark items, or of those texts that hold ``listed`` seeds."""
    for batch in batches:
        for row, end, data, bounds in text_chunks(batch, "text"):
            words, of_text = _words(data, bounds)
            if listed:
                kept = lambda seeds, text, short: listed(seeds)
            else:
                kept = lambda seeds, text, short: short == (np.diff(of_text) < LONG_ITEM)[text]
            seeds, text, at = _all_seeds(words, of_text, kept)
            rows, sizes = np.unique(text, return_counts=True)
            if not len(rows):
                continue
            held = [words[of_text[i] : of_text[i + 1]].view(np.int64) for i in rows]
            lengths = np.concatenate([[0], np.cumsum([len(w) for w in held])]).astype(np.int32)
            cuts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            fields = pa.StructArray.from_arrays([pa.array(seeds), pa.array(at)], ["seed", "at"])
            columns = [
                batch.column(key).take(pa.array(row + rows)),
                pa.ListArray.from_arrays(lengths, np.concatenate(held)),
                pa.ListArray.from_arrays(cuts, fields),
            ]
            yield pa.record_batch(columns, [key, "words", "seeds"])


def _verified(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Overlaps of each text with its candidates; one that lies inside another isn't listed."""
    for batch in batches:
        found = []
        for i in range(batch.num_rows):
            text = batch.column("words")[i].values.to_numpy().view(U64)
            overlaps = []
            for candidate in batch.column("candidates")[i]:
                item, shift = candidate["words"].values.to_numpy().view(U64), candidate["shift"].as_py()
                overlap = _longest_overlap(text, item, shift)
                if overlap[1] < min_words:
                    overlap = _whole_item(text, item, shift)
                if overlap:
                    overlaps.append((overlap[0], -overlap[1], -overlap[2], candidate["item_id"].as_py()))
            until = 0
            for first, length, equal, item_id in sorted(overlaps):
                if first - length > until:
                    until = first - length
                    found.append((batch.column("row")[i].as_py(), batch.column("doc_id")[i].as_py(), item_id, first, -length, -equal))
        if found:
            yield pa.record_batch([pa.array(c) for c in zip(*found)], ["row", "doc_id", "item_id", "first_word", "n_words", "n_equal"])


def find_benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The passages of each text that are in the benchmark: doc_id, item_id, first_word, n_words, n_equal.

    ``first_word`` is where an overlap starts in the text, ``n_words`` its length and
    ``n_equal`` how many of its words are the same.  Words are compared without case and
    punctuation.  An overlap has ``min_words`` words or is a whole item.  Items of under five
    words must be the whole text.  Where several items share a passage, one of them is named.

    Null and empty texts and items overlap with nothing.  Null ids are passed over.  Rows that
    share an id are reported once for each passage.  An empty table on either side gives an empty table.
    """
    docs = carried(docs, "doc_id", "text").drop("others").where("doc_id is not null")
    items = carried(benchmark, "item_id", "text").drop("others").where("item_id is not null")
    types = dict(docs.dtypes) | dict(items.dtypes)
    run = new_run_dir(docs.sparkSession, "benchmark-overlaps")
    lists = "words array<long>, seeds array<struct<seed: long, at: long>>"

    items = items.mapInArrow(lambda b: _with_words(b, "item_id"), f"item_id {types['item_id']}, {lists}")
    items = write_parquet(items.withColumn("item", F.monotonically_increasing_id()), f"{run}/items")
    places = items.select("item", F.inline("seeds")).withColumnRenamed("at", "item_at").distinct()
    # A long text has thousands of seeds, and any that pass by mistake keep it: two filters make that rare.
    filters = [filter_of(places.select(F.shiftright("seed", shift).alias("key"))) for shift in (0, 24)]

    def listed(seeds: np.ndarray) -> np.ndarray:
        seeds = seeds.view(np.int64)
        return passes(filters[0].value, seeds) & passes(filters[1].value, seeds >> 24)

    texts = docs.mapInArrow(lambda b: _with_words(b, "doc_id", listed), f"doc_id {types['doc_id']}, {lists}")
    texts = write_parquet(texts.withColumn("row", F.monotonically_increasing_id()), f"{run}/texts")
    hits = texts.select("row", F.inline("seeds"))

    def overlaps(hits: DataFrame, places: DataFrame) -> DataFrame:
        aligned = hits.join(places, "seed").select("row", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
        candidate = F.struct("item_id", "shift", "words")
        candidates = aligned.join(items, "item").groupBy("row").agg(F.collect_list(candidate).alias("candidates"))
        schema = f"row long, doc_id {types['doc_id']}, item_id {types['item_id']}, first_word long, n_words long, n_equal long"
        return texts.select("row", "doc_id", "words").join(candidates, "row").mapInArrow(lambda b: _verified(b, min_words), schema)

    one = places.groupBy("seed").agg(F.min(F.struct("item", "item_at")).alias("one"), F.count("*").alias("n"))
    one = write_parquet(one, f"{run}/seeds")
    first = write_parquet(overlaps(hits, one.select("seed", "one.*")), f"{run}/first")
    inside = (hits["at"] >= F.col("first_word")) & (hits["at"] < F.col("first_word") + F.col("n_words"))
    open_hits = hits.join(first.withColumnRenamed("row", "same"), (hits["row"] == F.col("same")) & inside, "left_anti")
    others = places.join(one.where("n > 1"), "seed").where("struct(item, item_at) <> one").select("seed", "item", "item_at")
    best = F.max(F.struct("n_equal", "n_words", "item_id")).alias("best")
    return (
        first.unionByName(overlaps(open_hits, others))
        .groupBy("doc_id", "first_word")
        .agg(best)
        .select("doc_id", "best.item_id", "first_word", "best.n_words", "best.n_equal")
    )


def _longest_overlap(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Best stretch where item word j meets text word j + shift: (first word in the text, words, equal words)."""
    first, until = max(0, -shift), min(len(item), len(text) - shift)
    equal = item[first:until] == text[first + shift : until + shift]
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, _REPLACED))])
    lowest = np.minimum.accumulate(total)
    end = int((total - lowest).argmax())
    start = int(total[: end + 1].argmin())
    return first + shift + start, end - start, int(equal[start:end].sum())


def _whole_item(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """The same for all of the item, if enough of its words are in their places."""
    first, until = max(0, -shift), min(len(item), len(text) - shift)
    n_equal = int((item[first:until] == text[first + shift : until + shift]).sum())
    replaced = len(item) // 5 if len(item) >= EXACT_BELOW else 0
    return (first + shift, until - first, n_equal) if n_equal >= len(item) - replaced else None
