"""Group near-duplicate texts by weighted MinHash signatures (BagMinHash).

A text is a multiset of five-word shingles: a shingle that occurs three times
weighs three.  Each shingle runs Poisson processes over the ranges of weight
0-1, 1-2, 2-4, 4-8 and so on, seeded by the shingle and the range alone.  Every
event has a time, a place in the signature and a weight at which it lies; it
counts if the shingle's weight in the text reaches that far.  The signature
keeps the first event of each place.  Two signatures agree in a place with
exactly the probability of the weighted Jaccard similarity.  Most events come
too late to matter and are never drawn.

Bands of the signature put similar texts into common buckets.  A bucket's texts
are compared with its hub, the text that meets most others over all buckets,
and with its smallest id, so a group of n texts costs n comparisons per bucket
and not n squared.  Where a bucket still holds several groups, all its texts are
compared across groups, block by block, so every link between groups that share
a bucket is found.  Exact copies are grouped beforehand.  Compared texts are
linked if the overlap of their multisets, counted in full, is large enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.llm.components import connected_components
from billfold.llm.sketch import filter_of, passes
from billfold.llm.textarrays import (
    U64,
    mix,
    split_words,
    text_chunks,
    window_fingerprints,
    windows_inside,
    word_fingerprints,
)
from billfold.storage import new_run_dir, write_parquet

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
_CHUNK_BYTES = 1 << 19
_TEXT_BITS = 20
_SLICE = 1000


def shingle_bags(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, shingle and how often it occurs there.

    A text of fewer than five words is one shingle.
    """
    starts, ends, of_text = split_words(data, bounds)
    words = word_fingerprints(data, starts, ends)
    first = np.flatnonzero(windows_inside(of_text, len(words), SHINGLE))
    shingles = window_fingerprints(words, SHINGLE)[first]
    text = np.searchsorted(of_text, first, side="right") - 1
    sizes = np.diff(of_text)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    whole = np.zeros(len(short), dtype=U64)
    for place in range(SHINGLE - 1):
        has = sizes[short] > place
        whole[has] = mix(whole[has] + words[of_text[short[has]] + place])
    text, shingles = np.concatenate([text, short]), np.concatenate([shingles, whole])
    keys, counts = np.unique(text.astype(U64) << U64(64 - _TEXT_BITS) | shingles >> U64(_TEXT_BITS), return_counts=True)
    return (keys >> U64(64 - _TEXT_BITS)).astype(np.int64), keys & U64((1 << (64 - _TEXT_BITS)) - 1), counts


def signatures(text: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """First event times, one row of ``size`` places per text; texts without shingles keep infinity."""
    times = np.full((n_texts, size), np.inf)
    total = np.bincount(text, weights, n_texts)
    until = np.where(total > 0, size * (math.log(size) + 4) / np.maximum(total, 1), 0.0)
    # One process per shingle and range of weight: [0, 1), [1, 2), [2, 4), ...
    processes = []
    low, high = 0, 1
    while (reached := np.flatnonzero(weights > low)).size:
        processes.append((text[reached], mix(shingles[reached], 3 + high.bit_length()), weights[reached], low, high))
        low, high = high, 2 * high
    open_texts = total > 0
    while open_texts.any():
        for owner, seed, weight, low, high in processes:
            chosen = np.flatnonzero(open_texts[owner])
            owner, seed, weight = owner[chosen], seed[chosen], weight[chosen]
            now = np.zeros(len(owner))
            while len(owner):
                seed = mix(seed)
                now = now - np.log1p(-(seed >> U64(11)).astype(np.float64) * 2.0**-53) / (high - low)
                early = np.flatnonzero(now <= until[owner])
                owner, seed, weight, now = owner[early], seed[early], weight[early], now[early]
                draw = mix(seed, 1)
                place = (draw >> U64(32)) % U64(size)
                inside = low + (draw & U64(0xFFFFFFFF)) % U64(high - low) < weight
                np.minimum.at(times.reshape(-1), (owner * size + place.astype(np.int64))[inside], now[inside])
        open_texts &= np.isinf(times).any(axis=1)
        until[open_texts] *= 2
    return times


def band_prints(times: np.ndarray) -> np.ndarray:
    """One fingerprint per band, different for each band."""
    values = mix(times.view(U64)).reshape(len(times), BANDS, ROWS)
    prints = np.zeros(values.shape[:2], dtype=U64) + np.arange(BANDS, dtype=U64)
    for row in range(ROWS):
        prints = mix(prints ^ values[:, :, row], row)
    return prints


def _blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Deal the texts of each bucket that holds several groups into blocks in which all pairs across groups meet.

    Of two groups at least one isn't the bucket's largest.  The texts outside the
    largest group (``row`` isn't null) meet all texts of the bucket (``column``),
    at most ``_SLICE`` of either kind in a block on average.
    """
    placed = members.join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("bucket").agg(
        F.sum("size").alias("n"), F.max("size").alias("most"), F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("*").alias("n_groups")
    ).where("n_groups > 1")
    mixed = mixed.select("bucket", "largest", F.ceil((F.col("n") - F.col("most")) / _SLICE).alias("rows"), F.ceil(F.col("n") / _SLICE).alias("columns"))
    placed = placed.join(mixed, "bucket").select(
        "*", F.when(F.col("component") != F.col("largest"), F.pmod(F.xxhash64("id"), "rows")).alias("row"), F.pmod(F.xxhash64("id"), "columns").alias("column")
    )
    up_to = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    down = F.transform(up_to("rows"), lambda i: F.struct(i.alias("i"), F.col("column").alias("j")))
    along = F.transform(up_to("columns"), lambda j: F.struct(F.col("row").alias("i"), j.alias("j")))
    block = F.explode(F.when(F.col("row").isNull(), down).otherwise(F.array_union(down, along))).alias("block")
    return placed.select("bucket", "id", "component", "row", "column", block).select("bucket", "block.*", "id", "component", "row", "column")


def _links_of_block(block: pa.Table, similarity: float) -> pa.Table:
    """Similar texts of different groups (a, b) in one block (i, j, id, component, row, column, bag)."""
    bags = block.column("bag").combine_chunks()
    sizes = bags.value_lengths().to_numpy()
    order = np.argsort(sizes, kind="stable")
    bags, sizes = bags.take(pa.array(order)), sizes[order]
    ids, groups, columns = (block.column(c).to_numpy()[order] for c in ("id", "component", "column"))
    rows = block.column("row").fill_null(-1).to_numpy()[order]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    distinct, elements = np.unique(bags.flatten().to_numpy(), return_inverse=True)
    own = np.zeros(len(distinct), dtype=bool)
    # Sizes that differ too much rule out a link.
    first = np.searchsorted(sizes, similarity * sizes - 1e-6)
    until = np.searchsorted(sizes, sizes / similarity + 1e-6, side="right")
    meets = columns == block.column("j")[0].as_py()
    found = []
    for x in np.flatnonzero(rows == block.column("i")[0].as_py()):
        others = slice(first[x], until[x])
        mine = elements[bounds[x] : bounds[x + 1]]
        own[mine] = True
        shared = own[elements[bounds[first[x]] : bounds[until[x]]]]
        common = np.add.reduceat(shared, bounds[others] - bounds[first[x]], dtype=np.int64)
        own[mine] = False
        alike = (common >= similarity * (sizes[x] + sizes[others] - common)) & meets[others] & (groups[others] != groups[x])
        found.append(np.stack([np.full(alike.sum(), ids[x]), ids[others][alike]]))
    pairs = np.sort(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1), axis=0)
    return pa.table({"a": pairs[0], "b": pairs[1]})


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after joining those that ``links`` connect."""
    ends = links
    for end in ("a", "b"):
        of_end = groups.select(F.col("id").alias(end), F.col("component").alias("of"))
        ends = ends.join(of_end, end, "left").withColumn(end, F.coalesce("of", end)).select("a", "b")
    joined = connected_components(ends)
    moved = groups.join(joined.select(F.col("id").alias("component"), F.col("component").alias("into")), "component", "left")
    return moved.select("id", F.coalesce("into", "component").alias("component")).union(joined)


def group_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document (doc_id, text): doc_id, class_id, n_links, kept.

    ``class_id`` is the smallest id of the group, whose document is kept.
    ``n_links`` counts the different texts that the document's text was found similar to.

    Null texts and texts without words are groups of their own.  Null ids are
    passed over.  Rows that share an id count as one document.  An empty table
    gives an empty table.
    """
    run = new_run_dir(docs.sparkSession, "near-copies")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_chunks(batch, "text", _CHUNK_BYTES):
                times = signatures(*shingle_bags(data, bounds), end - row, BANDS * ROWS)
                empty = np.isinf(times[:, 0])
                offsets = np.concatenate([[0], np.cumsum(np.where(empty, 0, BANDS))]).astype(np.int32)
                bands = pa.ListArray.from_arrays(offsets, band_prints(times)[~empty].ravel().view(np.int64))
                others = [batch.column(c).slice(row, end - row) for c in ("doc_id", "c0", "c1")]
                yield pa.record_batch([*others, bands], ["doc_id", "c0", "c1", "bands"])

    copies = docs.select("doc_id", "text", F.xxhash64("text").alias("c0"), F.xxhash64(F.lit(1), "text").alias("c1"))
    signed_docs = write_parquet(
        copies.mapInArrow(signed, "doc_id long, c0 long, c1 long, bands array<long>"), f"{run}/signatures"
    )
    worded = signed_docs.where(F.size("bands") > 0)
    classes = worded.groupBy("c0", "c1").agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands"))
    buckets = classes.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("least")).where("n > 1")
    members = write_parquet(buckets.join(shared, "bucket"), f"{run}/buckets")
    meets = members.groupBy("id").agg(F.sum("n").alias("meets"))
    ranked = members.join(meets, "id")
    hubs = ranked.groupBy("bucket").agg(F.max(F.struct("meets", (-F.col("id")).alias("id"))).alias("hub"))
    with_hub = members.join(hubs, "bucket").select("id", F.explode(F.array(-F.col("hub.id"), "least")).alias("other"))
    pairs = with_hub.where("id <> other").select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
    pairs = write_parquet(pairs.distinct(), f"{run}/pairs")

    # A filter of the compared ids spares the texts a shuffle; the few others that it passes do no harm.
    compared = filter_of(pairs.select(F.explode(F.array(F.xxhash64("a"), F.xxhash64("b"))).alias("key")).distinct())

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(compared.value, batch.column("key").to_numpy())))
            for row, end, data, bounds in text_chunks(batch, "text", _CHUNK_BYTES):
                text, shingles, counts = shingle_bags(data, bounds)
                # The n-th occurrence of a shingle is an element of its own, so bags compare as sets.
                number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                elements = (mix(np.repeat(shingles, counts) ^ mix(number.astype(U64))) >> U64(32)).astype(np.uint32)
                offsets = np.searchsorted(np.repeat(text, counts), np.arange(end - row + 1)).astype(np.int32)
                yield pa.record_batch(
                    [batch.column("doc_id").slice(row, end - row), pa.ListArray.from_arrays(offsets, elements.view(np.int32))],
                    ["id", "bag"],
                )

    hashed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    texts = hashed.mapInArrow(bags, "id long, bag array<int>")
    texts = write_parquet(texts.dropDuplicates(["id"]), f"{run}/bags")

    def similar(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.select(F.col("id").alias("b"), F.col("bag").alias("bag_b")), "b").join(
            texts.select(F.col("id").alias("a"), F.col("bag").alias("bag_a")), "a"
        )
        common = F.size(F.array_intersect("bag_a", "bag_b"))
        return both.where(common >= similarity * (F.size("bag_a") + F.size("bag_b") - common)).select("a", "b")

    links = write_parquet(similar(pairs), f"{run}/links-0")
    groups = connected_components(links)
    # The first links leave most buckets with one group.  In the others, all pairs across groups are compared.
    blocks = _blocks(members, groups).join(texts, "id")
    more = blocks.groupBy("bucket", "i", "j").applyInArrow(lambda block: _links_of_block(block, similarity), "a long, b long")
    more = write_parquet(more.distinct(), f"{run}/links-1")
    links = links.union(more)
    groups = _merged(groups, more)
    n_links = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n_links"))
    grouped = (
        classes.select("id", "c0", "c1")
        .join(groups, "id", "left")
        .join(n_links, "id", "left")
        .select("c0", "c1", F.coalesce("component", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    found = worded.select("doc_id", "c0", "c1").join(grouped, ["c0", "c1"]).select("doc_id", "class_id", "n_links")
    alone = signed_docs.where(F.size("bands") == 0).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return found.union(alone).withColumn("kept", F.col("doc_id") == F.col("class_id"))
