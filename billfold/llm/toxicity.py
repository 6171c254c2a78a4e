"""Toxicity by a factorization machine over hashed terms.

Some words are toxic by themselves, others only together: an insult next to
the name of a group, say.  A linear model can't tell the two apart.  A
factorization machine adds a weight for every pair of terms, as the product of
two short vectors, so it also learns pairs that are rare in training.

Terms are lower-cased words and the first four and five bytes of longer ones,
which catch inflected and compound forms.  They are hashed, so no vocabulary
is kept.  The machine is fitted on a bounded sample of labelled texts
(``TRAINING_TEXTS``) and then scores every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.llm.rows import carried
from billfold.llm.textarrays import (
    U64,
    fold_case,
    letters,
    mix,
    split_words,
    text_chunks,
    word_fingerprints,
)

TRAINING_TEXTS = 8_000
THRESHOLD = 0.7
_HASH_BITS = 24
_FACTORS = 8
_MAX_TERMS = 4_096
_STEMS = (4, 5)


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of a chunk of texts, and the text that each belongs to."""
    data = fold_case(data)
    starts, ends, words = split_words(data, bounds, ~letters(data))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(words))
    found, owners = [word_fingerprints(data, starts, ends)], [text]
    for stem in _STEMS:
        long = ends - starts > stem
        found.append(mix(word_fingerprints(data, starts[long], starts[long] + stem), stem))
        owners.append(text[long])
    return (np.concatenate(found) >> U64(64 - _HASH_BITS)).astype(np.int64), np.concatenate(owners)


@dataclass
class FactorizationMachine:
    """``table`` maps a hashed term to its row in ``weights`` and ``factors``; row 0 is "unused"."""

    table: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, rows: np.ndarray, texts: np.ndarray, n_texts: int) -> np.ndarray:
        """Probability per text, from the model rows of its distinct terms."""
        return 1 / (1 + np.exp(-self._margins(rows, texts, n_texts)[0]))

    def _margins(self, rows: np.ndarray, texts: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
        total = np.stack([np.bincount(texts, f, n_texts) for f in self.factors[rows].T], axis=1)
        square = np.bincount(texts, (self.factors[rows] ** 2).sum(axis=1), n_texts)
        linear = np.bincount(texts, self.weights[rows], n_texts)
        return self.bias + linear + ((total**2).sum(axis=1) - square) / 2, total


def _distinct(rows: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    used = rows > 0
    pairs = np.unique(texts[used].astype(np.int64) << 32 | rows[used])
    return pairs & 0xFFFFFFFF, pairs >> 32


def fit(terms: list[np.ndarray], toxic: np.ndarray, epochs: int = 60, seed: int = 7) -> FactorizationMachine:
    """Fit on the hashed terms of each text and its label, 0 or 1.

    Keeps the terms whose share differs most between the classes, by a
    two-proportion test, then minimises the regularised logistic loss with Adam.
    """
    sizes = np.array([len(t) for t in terms], dtype=np.int64)
    texts = np.repeat(np.arange(len(terms)), sizes)
    vocabulary, rows = np.unique(np.concatenate([*terms, np.zeros(0, np.int64)]), return_inverse=True)
    label = toxic.astype(bool)
    positives, negatives = max(label.sum(), 1), max((~label).sum(), 1)
    in_toxic = np.bincount(rows, label[texts], len(vocabulary))
    in_clean = np.bincount(rows, ~label[texts], len(vocabulary))
    pooled = (in_toxic + in_clean + 1) / (positives + negatives + 2)
    spread = np.sqrt(pooled * (1 - pooled) * (1 / positives + 1 / negatives))
    distance = np.abs(in_toxic / positives - in_clean / negatives) / spread
    chosen = np.flatnonzero((distance > 4) & (in_toxic + in_clean >= 3))
    chosen = chosen[np.argsort(-distance[chosen], kind="stable")[:_MAX_TERMS]]

    place = np.zeros(len(vocabulary), dtype=np.int64)
    place[chosen] = np.arange(1, len(chosen) + 1)
    table = np.zeros(1 << _HASH_BITS, dtype=np.uint16)
    table[vocabulary[chosen]] = place[chosen]
    rows, texts = _distinct(place[rows], texts)

    random = np.random.default_rng(seed)
    rate = label.mean() if len(label) else 0.0
    model = FactorizationMachine(
        table,
        float(np.log((rate + 0.01) / (1.01 - rate))) - 1.0,
        np.zeros(len(chosen) + 1),
        random.normal(0, 0.01, (len(chosen) + 1, _FACTORS)),
    )
    model.factors[0] = 0
    state = [np.zeros_like(p) for p in (model.weights, model.weights, model.factors, model.factors)]
    balance = np.where(label, np.sqrt(negatives / positives), 1.0)
    for step in range(1, 5 * epochs + 1):
        margins, total = model._margins(rows, texts, len(terms))
        error = balance * (1 / (1 + np.exp(-margins)) - label) / max(len(terms), 1)
        model.bias -= 0.5 * error.sum()
        pull = error[texts]
        gradients = (
            np.bincount(rows, pull, len(model.weights)) + 1e-5 * model.weights,
            np.stack([np.bincount(rows, pull * t[texts], len(model.weights)) for t in total.T], axis=1)
            - np.bincount(rows, pull, len(model.weights))[:, None] * model.factors
            + 1e-4 * model.factors,
        )
        for i, (parameter, gradient) in enumerate(zip((model.weights, model.factors), gradients)):
            first, second = state[2 * i], state[2 * i + 1]
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            parameter -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def fit_on_sample(docs: DataFrame, labels: DataFrame, n_texts: int = TRAINING_TEXTS) -> FactorizationMachine:
    """Fit on at most ``n_texts`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and toxic.  Rows without a label are passed over; of
    repeated ids the largest label counts.  Without any labels, every text scores low.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(n_texts)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_chunks(batch, "text"):
                hashed, text = _terms(data, bounds)
                pairs = np.unique(text << _HASH_BITS | hashed)
                offsets = np.searchsorted(pairs >> _HASH_BITS, np.arange(end - row + 1)).astype(np.int32)
                hashed = (pairs & ((1 << _HASH_BITS) - 1)).astype(np.int32)
                yield pa.record_batch(
                    [pa.ListArray.from_arrays(offsets, hashed), batch.column("toxic").slice(row, end - row)], ["terms", "toxic"]
                )

    found = sample.mapInArrow(terms, "terms array<int>, toxic int").toArrow()
    lists = found.column("terms").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = lists.flatten().to_numpy()
    return fit(np.split(flat, np.cumsum(sizes)[:-1]) if len(sizes) else [], found.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """One row per input row: doc_id, score (0 to 1), others (a struct of the remaining columns).

    A null or empty text gets the score of a text without known terms.
    """
    docs = carried(docs, "doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, end, data, bounds in text_chunks(batch, "text"):
                hashed, texts = _terms(data, bounds)
                scores[row:end] = model.score(*_distinct(model.table[hashed].astype(np.int64), texts), end - row)
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores), batch.column("others")], ["doc_id", "score", "others"])

    types = dict(docs.dtypes)
    return docs.mapInArrow(scored, f"doc_id {types['doc_id']}, score double, others {types['others']}")
