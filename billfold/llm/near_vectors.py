"""Link vectors of high cosine with a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
projection.  Vectors near a cut go to both sides, so close pairs are rarely
parted, and a pair that one tree parts is met in another.  Vectors are compared
within leaves only, in double precision.

Splits are fitted on a bounded sample (``SAMPLE_VECTORS``); every vector is then
sent down every tree.  Large leaves, such as dense groups of near copies that no
projection parts, are compared in square tiles spread over tasks, each tile
holding a bounded number of vectors.  Tasks return how many links each vector
has and a spanning forest of them, never all pairs.  Exact copies are grouped
beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.llm.components import connected_components
from billfold.storage import new_run_dir, write_parquet

COSINE = 0.95
TREES = 6
LEAF_VECTORS = 512
SAMPLE_VECTORS = 16_384
_TILE_VECTORS = 1_024
#: Half-width of the overlap at a cut, in typical projected distances of a pair at the limit.
_SPILL = 0.6


@dataclass
class Forest:
    """Inner nodes: direction, cut and children; a negative child -n - 1 is leaf n."""

    width: int
    margin: float
    roots: list[int] = field(default_factory=list)
    nodes: list[tuple[np.ndarray, float, int, int]] = field(default_factory=list)
    n_leaves: int = 0

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (vector number, leaf) pairs, sorted by vector and leaf."""
        found = []
        todo = [(root, np.arange(len(vectors))) for root in self.roots]
        while todo:
            node, chosen = todo.pop()
            if node < 0:
                found.append(np.stack([chosen, np.full(len(chosen), -node - 1)]))
            elif len(chosen):
                direction, cut, left, right = self.nodes[node]
                at = vectors[chosen] @ direction - cut
                todo += [(left, chosen[at <= self.margin]), (right, chosen[at >= -self.margin])]
        pairs = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
        return tuple(pairs[:, np.lexsort((pairs[1], pairs[0]))])


def fit_forest(sample: np.ndarray, leaf_size: float, cosine: float = COSINE, trees: int = TREES, seed: int = 3) -> Forest:
    """Split a sample of unit vectors until leaves have ``leaf_size`` or no cut parts them."""
    random = np.random.default_rng(seed)
    width = sample.shape[1]
    forest = Forest(width, _SPILL * np.sqrt(max(2 - 2 * cosine, 0) / width))

    def grow(chosen: np.ndarray) -> int:
        if len(chosen) > leaf_size:
            direction = random.normal(size=width)
            direction /= np.linalg.norm(direction)
            at = sample[chosen] @ direction
            cut = float(np.median(at))
            parts = chosen[at <= cut + forest.margin], chosen[at >= cut - forest.margin]
            if max(map(len, parts)) < 0.9 * len(chosen):
                node = len(forest.nodes)
                forest.nodes.append((direction, cut, 0, 0))
                forest.nodes[node] = (direction, cut, grow(parts[0]), grow(parts[1]))
                return node
        forest.n_leaves += 1
        return -forest.n_leaves

    forest.roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    return forest


def _unit(lists: pa.Array, width: int) -> np.ndarray:
    vectors = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), width)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of tiny or huge numbers stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare(tile: pa.Table, cosine: float) -> pa.Table:
    """Links between the two sides of a tile that no earlier leaf has met."""
    leaf, left, right = (tile.column(c)[0].as_py() for c in ("leaf", "i", "j"))
    width = len(tile.column("embedding")[0])
    vectors = _unit(tile.column("embedding").combine_chunks(), width)
    ids, copies, block = (tile.column(c).to_numpy() for c in ("id", "n", "block"))
    lists = tile.column("leaves").combine_chunks()
    owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    before = lists.flatten().to_numpy()
    earlier, place = np.unique(before[before < leaf], return_inverse=True)
    visits = np.zeros((len(ids), len(earlier)), dtype=np.float32)
    visits[owner[before < leaf], place] = 1
    a, b = np.flatnonzero(block == left), np.flatnonzero(block == right)
    linked = (vectors[a] @ vectors[b].T >= cosine) & (visits[a] @ visits[b].T == 0)
    linked &= ids[a][:, None] != ids[b]
    if left == right:
        links = linked @ copies[a]
        order, edges = a, linked
    else:
        links = np.concatenate([linked @ copies[b], copies[a] @ linked])
        order = np.concatenate([a, b])
        edges = np.zeros((len(order), len(order)), dtype=bool)
        edges[: len(a), len(a) :] = linked
        edges[len(a) :, : len(a)] = linked.T
    least = ids[order].copy()
    while True:
        nearer = np.minimum(least, np.where(edges, least, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        if (nearer == least).all():
            break
        least = nearer
    has = links > 0
    return pa.table({"id": ids[order][has], "links": links[has].astype(np.int64), "least": least[has]})


def link_near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per input row (vec_id, embedding): vec_id, n_links, component_id, kept.

    ``n_links`` counts the other rows that lie within the cosine, copies
    included.  ``component_id`` is the smallest id that links lead to; its row is kept.

    Vectors that are null, empty, all zero, or hold a null or non-finite number
    link with nothing, nor do vectors of different length.  Null ids are passed
    over; of rows that share an id and a vector, each counts as a copy.  An empty
    table gives an empty table.
    """
    run = new_run_dir(vectors.sparkSession, "near-vectors")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    hashed = vectors.withColumns(
        {"usable": usable, "h0": F.xxhash64("embedding"), "h1": F.xxhash64(F.lit(1), "embedding")}
    )
    classes = hashed.where("usable").groupBy("h0", "h1").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"), F.any_value("embedding").alias("embedding")
    )
    classes = write_parquet(classes, f"{run}/classes")
    links = write_parquet(_links(classes, cosine), f"{run}/links")

    per_class = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    known = (
        classes.select("id", "n", "h0", "h1")
        .join(per_class, "id", "left")
        .join(groups, "id", "left")
        .select("h0", "h1", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    alone = hashed.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = hashed.where("usable").join(known, ["h0", "h1"]).select("vec_id", "n_links", "component_id")
    return found.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _links(classes: DataFrame, cosine: float) -> DataFrame:
    """(id, links, least) for the vectors that each compared tile links."""
    total = classes.count()
    widths = classes.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    width = widths[0].width if widths else 1
    sample = classes.where(F.size("embedding") == width).orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).select("embedding").toArrow()
    sample = _unit(sample.column("embedding").combine_chunks(), width)
    forest = fit_forest(sample, max(LEAF_VECTORS * len(sample) / max(total, 1), 8), cosine)
    shared = classes.sparkSession.sparkContext.broadcast(forest)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = shared.value
        for batch in batches:
            embeddings = batch.column("embedding")
            sizes = embeddings.value_lengths().to_numpy()
            usual = np.flatnonzero(sizes == forest.width)
            vector, leaf = forest.leaves(_unit(embeddings.take(pa.array(usual)), forest.width))
            # Vectors of another length share one leaf per length.
            unusual = np.flatnonzero(sizes != forest.width)
            vector = np.concatenate([usual[vector], unusual])
            leaf = np.concatenate([leaf, forest.n_leaves + sizes[unusual]])
            order = np.argsort(vector, kind="stable")
            offsets = np.searchsorted(vector[order], np.arange(len(sizes) + 1)).astype(np.int32)
            leaves = pa.ListArray.from_arrays(offsets, leaf[order].astype(np.int64))
            yield pa.record_batch([batch.column("id"), batch.column("n"), embeddings, leaves], ["id", "n", "embedding", "leaves"])

    kind = dict(classes.dtypes)["embedding"]
    routes = classes.select("id", "n", "embedding").mapInArrow(routed, f"id long, n long, embedding {kind}, leaves array<long>")
    rows = routes.withColumn("leaf", F.explode("leaves"))
    tiles = rows.groupBy("leaf").agg(F.ceil(F.count("*") / _TILE_VECTORS).cast("int").alias("blocks"))
    placed = rows.join(tiles, "leaf").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    sides = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("side")
    placed = placed.select("leaf", "leaves", "id", "n", "embedding", "block", sides)
    return (
        placed.select("*", F.least("block", "side").alias("i"), F.greatest("block", "side").alias("j"))
        .groupBy("leaf", "i", "j")
        .applyInArrow(lambda tile: _compare(tile, cosine), "id long, links long, least long")
    )
