"""Vectors, addresses, packing, toxicity and the pipeline, on small rows made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from billfold.llm.near_vectors import fit_forest, link_near_vectors
from billfold.llm.packing import assign, pack_documents, powers_of_two
from billfold.llm.queries import tokenizer_file
from billfold.llm.suffix_merge import front_code, front_decode, merge_runs, shared_prefixes
from billfold.llm.toxicity import fit_on_sample, score_toxicity
from billfold.llm.url_filter import build_cascade, is_listed, judge_pages


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(40, 16))
    vectors = {i: centers[i % 40] + rng.normal(size=16) * (0.02 + i % 5 / 20) for i in range(300)}
    vectors |= {300: vectors[7], 301: vectors[7] * 1e-200, 302: np.ones(3), 303: np.ones(3) * 2}
    odd = {400: None, 401: np.zeros(16), 402: [*[1.0] * 15, None], 403: [*[1.0] * 15, float("nan")], 404: [], 405: [float("inf")] * 16}
    rows = [(i, None if v is None else [x if x is None else float(x) for x in v]) for i, v in {**vectors, **odd}.items()]
    found = {r.vec_id: r for r in link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}

    unit = {i: np.asarray(v) / np.abs(v).max() / np.linalg.norm(np.asarray(v) / np.abs(v).max()) for i, v in vectors.items()}
    near = {a: [b for b in unit if a != b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95] for a in unit}
    group = {i: i for i in [*unit, *odd]}
    for a, others in near.items():
        for b in others:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(near.get(i, ())) for i in group}
    assert {i: r.component_id for i, r in found.items()} == group


def test_the_forest_keeps_near_pairs_together():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3_000, 32))
    moved = points + rng.normal(size=points.shape) * 0.2
    points, moved = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (points, moved))
    forest = fit_forest(points, 100)
    leaves = [set(zip(*map(list, forest.leaves(x)))) for x in (points, moved)]
    assert forest.n_leaves > 100
    met = {vector for vector, _ in leaves[0] & leaves[1]}
    near = np.flatnonzero((points * moved).sum(axis=1) >= 0.95)
    assert len(near) > 1_000 and np.isin(near, list(met)).mean() > 0.99


def test_merging_front_coded_runs_sorts():
    rng = random.Random(3)
    runs = []
    for size in (1, 40, 7, 0, 25):
        rows = sorted(bytes(rng.choices(b"ab", k=9)) for _ in range(size))
        rows = np.frombuffer(b"".join(rows), np.uint8).reshape(size, 9)
        shared = shared_prefixes(rows)
        assert (front_decode(shared, front_code(rows, shared), 9) == rows).all()
        runs.append((rows, shared))
    order, shared = merge_runs(runs)
    merged = np.concatenate([r for r, _ in runs])[order]
    assert [r.tobytes() for r in merged] == sorted(r.tobytes() for r in merged)
    assert (shared == shared_prefixes(merged)).all()


def test_packing_round_trip(spark):
    rng = random.Random(6)
    texts = {i: " ".join(rng.choice(["The", "dog's", "été,", "x-9", "\x1cq", "straße"]) for _ in range(rng.randrange(400))) for i in range(60)}
    texts |= {60: "", 61: None, 62: "<|endoftext|> a", 63: "long " * 9_000}
    docs = spark.createDataFrame([*texts.items(), (None, "a b")], "doc_id long, text string").repartition(2)
    pieces = pack_documents(docs, tokenizer_file(), capacity=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in [*texts.items(), (None, "a b")]:
        ids = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in ends.values())


def test_packing_balances_cost():
    lengths = np.array([100] * 4 + [10] * 40)
    pieces, placed = assign(lengths, np.full(4, 200))
    assert (placed == lengths).all()
    assert sorted(sequence for document, _, _, sequence, _ in pieces if document < 4) == [0, 1, 2, 3]
    assert powers_of_two(13).tolist() == [8, 4, 1]


def test_pairs_of_terms_make_a_text_toxic(spark):
    """Neither made-up word alone is toxic, both together are; ordinary ones never."""
    rng = random.Random(8)
    rows = []
    for i in range(1_200):
        words = [f"w{rng.randrange(60)}" for _ in range(20)]
        a, b = rng.random() < 0.5, rng.random() < 0.5
        rows.append((i, " ".join(words + ["zorbs"] * a + ["glimmish"] * b), int(a and b)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_on_sample(table.drop("toxic"), table.where("doc_id < 800"))
    held_out = score_toxicity(table.where("doc_id >= 800"), model).select("score", "others.toxic").collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held_out]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in score_toxicity(odd, model).collect())


def test_cascade_is_exact(spark):
    keys = spark.range(5_000).selectExpr("cast(id as string) as key")
    levels = build_cascade([str(i) for i in range(0, 5_000, 7)], keys)
    assert len(levels) > 1
    assert {int(r.key) for r in keys.where(is_listed(keys.key, levels)).collect()} == set(range(0, 5_000, 7))


@pytest.mark.parametrize("n_listed", [3, 4_000])
def test_cascades_grow_with_the_list_and_not_with_the_corpus(spark, n_listed):
    keys = spark.range(400_000).selectExpr("cast(id as string) as key")
    listed = range(0, 400_000, 400_000 // n_listed)
    levels = build_cascade(map(str, listed), keys)
    assert sum(len(level.words) for level in levels) <= n_listed
    assert {int(r.key) for r in keys.where(is_listed(keys.key, levels)).collect()} == set(listed)


def test_page_verdicts(spark):
    urls = {
        1: ("https://A.Example.org/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
        2: ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        3: ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        4: ("http://x.com/de", "x.com", "/de", None, "allow"),
        5: ("http://m.free-bets.example.com/en/", "m.free-bets.example.com", "/en/", None, "block"),
        6: (None, "", "", None, "allow"),
        7: ("example.org/es/", "", "", None, "allow"),
        8: ("http://org", "org", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, v[0], "clash") for k, v in urls.items()], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages).collect()}
    assert found == {k: v[1:] for k, v in urls.items()}


@pytest.mark.parametrize("folder", ["odd"])
def test_pipeline_keeps_columns_and_packs_what_is_left(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(300)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.dtypes == docs.dtypes, name
        assert 0 < kept.count() <= docs.count(), name
    packed = corpus_pipeline.run(spark, tables)
    assert packed.selectExpr("count(distinct doc_id) > 500").first()[0]
