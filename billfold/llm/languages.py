"""Tell the language of texts by weighing several kinds of evidence.

* The text itself: frequencies of three-byte strings in each language, fitted
  on a bounded sample of the texts that declare it.
* The language that the page's markup, or its metadata, declares.  Often right,
  sometimes a template's default.
* The address suffix and the host.  What the texts below a host say on their own
  is summed up by grouped aggregation.  Hosts with few texts lean on their
  suffix, and suffixes on the whole corpus.

All are combined by Bayes' rule.  One more class, ``und``, has no language at
all: every string is equally likely.  Texts that fit it best are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold.llm.textarrays import between, fold_case, text_chunks
from billfold.storage import new_run_dir, write_parquet

#: For each language.
TRAINING_TEXTS = 1_000
UNDETERMINED = "und"
#: Texts of a language that the others of it must recognize.
MIN_TEXTS = 3
#: Strings overlap and repeat, so a text counts as this share of its strings.
INDEPENDENT_SHARE = 0.1
#: How often a declared language is the true one.
DECLARED_RIGHT = 0.9
#: Texts' worth of trust in the parent when estimating a host's or a suffix's mix.
PARENT_WEIGHT = 20.0
_BUCKETS = 1 << 15
_TELLING = 30  # strings that a text needs for that
_UNSEEN = 0.1  # occurrences that a string gets on top when texts are tested against each other


def _strings(data: np.ndarray) -> np.ndarray:
    """Hashed three-byte strings, lower case; 0 where one holds anything but letters and blanks.

    The last two of a chunk are padding.
    """
    folded = np.append(fold_case(data), np.zeros(2, np.uint8))
    spoken = between(folded, "a", "z") | (folded >= 0x80) | (folded == 0x20)
    spoken = spoken[:-2] & spoken[1:-1] & spoken[2:]
    folded = folded.astype(np.uint32)
    joined = folded[:-2] << np.uint32(16) | folded[1:-1] << np.uint32(8) | folded[2:]
    return np.maximum((joined * np.uint32(0x9E3779B1)) >> np.uint32(17), 1) * spoken


@dataclass
class LanguageModel:
    """``log_odds[k]`` compares language k with no language at all, per string."""

    languages: list[str]
    log_odds: np.ndarray

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Evidence for each language in each text, against ``und``."""
        strings = _strings(data)
        totals = [np.concatenate([[0.0], np.cumsum(odds[strings], dtype=np.float64)])[bounds] for odds in self.log_odds]
        return INDEPENDENT_SHARE * np.diff(np.stack(totals, axis=1), axis=0)


def language_code(declared: Column) -> Column:
    """The two or three letters of a language tag such as ``en-GB``, or null."""
    code = F.regexp_extract(F.lower(declared), "^([a-z]{2,3})(?:[-_].*)?$", 1)
    return F.when((code != "") & (code != UNDETERMINED), code)


_NO_COUNTS = pa.schema([("language", pa.string()), ("counts", pa.binary())]).empty_table()


def _fitted(texts: pa.Table) -> pa.Table:
    """Counts of one language's strings, if its texts have more in common than their letters.

    Each text is tested against the others.  Strings inside words must be likelier than if letters
    followed each other as often as the text has them, so neither one text nor meaningless ones make a language.  Only
    texts that pass are counted.
    """
    counts, letters = np.zeros(_BUCKETS, np.int64), np.zeros(256, bool)
    found = []
    for batch in texts.to_batches():
        for _, _, data, bounds in text_chunks(batch, "text"):
            strings = _strings(data)
            folded = np.append(fold_case(data), np.zeros(2, np.uint8))
            for start, end in zip(bounds[:-1], bounds[1:]):
                places = start + np.flatnonzero(strings[start:end])
                three = folded[places[:, None] + np.arange(3)]
                three = three[(three != 0x20).all(axis=1)]  # inside a word
                own = np.bincount(three.ravel(), minlength=256)
                if len(three) >= _TELLING:
                    exact = np.unique(three @ np.array([1 << 16, 1 << 8, 1]), return_counts=True)
                    found.append((*exact, own, np.unique(strings[places], return_counts=True)))
                    letters |= own > 0
    if not found:
        return _NO_COUNTS
    kinds, index = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    totals = np.bincount(index, np.concatenate([f[1] for f in found]), len(kinds))
    known = 0
    for own_kinds, times, own, hashed in found:
        others = totals[np.searchsorted(kinds, own_kinds)] - times + _UNSEEN
        likely = np.log(others / (totals.sum() - times.sum() + _UNSEEN * np.count_nonzero(letters) ** 3))
        own = own[own > 0]
        if (times * likely).sum() > (own * np.log(own / own.sum())).sum():
            known += 1
            counts[hashed[0]] += hashed[1]
    if known < MIN_TEXTS or 2 * known < len(found):
        return _NO_COUNTS
    return pa.table([texts.column("language")[:1], pa.array([counts.tobytes()], pa.binary())], schema=_NO_COUNTS.schema)


def fit_on_sample(texts: DataFrame, n_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit each declared language on about ``n_texts`` of its distinct texts (text, declared), chosen by a hash.

    However rare a language is in the corpus, it gets a model of its own, if at least ``MIN_TEXTS``
    of its texts resemble each other.  Copies count once.  No task sees more of a language than its sample.
    """
    hashed = texts.select(language_code(F.col("declared")).alias("language"), "text").where("language is not null and text is not null")
    hashed = hashed.withColumn("place", F.shiftrightunsigned(F.xxhash64("text"), 1))
    # One row per code of two or three letters: 18,252 at most.
    shares = hashed.groupBy("language").agg((n_texts / F.approx_count_distinct("place")).alias("share"))
    chosen = hashed.join(F.broadcast(shares), "language").where(F.col("place") <= F.col("share") * float(1 << 63))
    sample = chosen.groupBy("language", "place").agg(F.any_value("text").alias("text"))
    counts = sample.groupBy("language").applyInArrow(_fitted, "language string, counts binary")
    counts = {row.language: np.frombuffer(row.counts, np.int64) for row in counts.toLocalIterator()}
    languages = sorted(counts)
    shares = [(counts[k] + 0.5) / (counts[k].sum() + 0.5 * _BUCKETS) for k in languages]
    odds = np.log(np.array(shares).reshape(len(languages), _BUCKETS) * _BUCKETS)
    odds[:, 0] = 0  # numbers, addresses and the like speak for no language, nor against one
    return LanguageModel(languages, odds.astype(np.float32))


def _normalized(logs: Column) -> Column:
    """Probabilities from logarithms of weights."""
    top = F.array_max(logs)
    weights = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def identify_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per input row of (doc_id, text, declared, host): doc_id, lang, confidence, accepted.

    ``declared`` and ``host`` may be null: then that evidence is missing.  So is the
    declared language if it has no model.  A host's suffix is what follows its last dot.  Texts with no more evidence for
    a language than for none get ``und`` and aren't accepted; that includes null
    and empty texts.  Repeated rows get equal results.  An empty table gives an
    empty table.
    """
    classes = [*model.languages, UNDETERMINED]
    shared = texts.sparkSession.sparkContext.broadcast(model)
    kind = dict(texts.dtypes)["doc_id"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_chunks(batch, "text"):
                scores = np.zeros((end - row, len(classes)))
                scores[:, :-1] = shared.value.score(data, bounds)
                offsets = np.arange(0, scores.size + 1, len(classes), dtype=np.int32)
                others = [batch.column(c).slice(row, end - row) for c in ("doc_id", "declared", "host")]
                yield pa.record_batch([*others, pa.ListArray.from_arrays(offsets, scores.ravel())], ["doc_id", "declared", "host", "evidence"])

    texts = texts.select("doc_id", "text", language_code(F.col("declared")).alias("declared"), "host")
    evidence = texts.mapInArrow(
        scored, f"doc_id {kind}, declared string, host string, evidence array<double>"
    )
    evidence = write_parquet(evidence, new_run_dir(texts.sparkSession, "language-evidence"))
    evidence = evidence.withColumn("suffix", F.substring_index("host", ".", -1))

    # What texts say on their own, summed per host, then per suffix, then overall.
    alone = evidence.select("host", "suffix", _normalized(F.col("evidence")).alias("p"))
    sums = [F.sum(F.col("p")[i]).alias(f"s{i}") for i in range(len(classes))]
    hosts = alone.groupBy("host", "suffix").agg(*sums)
    names = [f"s{i}" for i in range(len(classes))]
    suffixes = hosts.groupBy("suffix").agg(*(F.sum(n).alias(n) for n in names))
    overall = suffixes.agg(*(F.sum(n).alias(n) for n in names)).first()
    total = sum(overall[n] or 0.0 for n in names)
    prior = F.array(*(F.lit(((overall[n] or 0.0) + 1.0) / (total + len(names))) for n in names))

    def smoothed(parent: Column) -> Column:
        own = F.array(*names)
        size = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(own, parent, lambda x, p: (x + PARENT_WEIGHT * p) / (size + PARENT_WEIGHT))

    suffixes = suffixes.select("suffix", smoothed(prior).alias("of_suffix"))
    hosts = hosts.join(suffixes, "suffix").select("host", smoothed(F.col("of_suffix")).alias("of_host"))

    declares = F.col("declared").isin(model.languages)
    wrong = (1 - DECLARED_RIGHT) / max(len(model.languages) - 1, 1)
    declared = F.array(
        *(F.when(declares, F.log(F.when(F.col("declared") == c, DECLARED_RIGHT).otherwise(wrong))).otherwise(0.0) for c in model.languages),
        F.when(declares, F.log(F.lit(1 / max(len(model.languages), 1)))).otherwise(0.0),
    )
    fused = F.zip_with(
        F.zip_with("evidence", declared, lambda a, b: a + b), F.coalesce("of_host", prior), lambda a, p: a + F.log(p)
    )
    judged = evidence.join(hosts, "host", "left").select("doc_id", "evidence", _normalized(fused).alias("p"))
    best = F.array_max(F.zip_with("p", F.array(*map(F.lit, classes)), lambda p, c: F.struct(p.alias("p"), c.alias("lang"))))
    spoken = F.array_max("evidence") > 0
    return judged.select("doc_id", F.when(spoken, best["lang"]).otherwise(UNDETERMINED).alias("lang"), best["p"].alias("confidence")).select(
        "doc_id", "lang", "confidence", (F.col("lang") != UNDETERMINED).alias("accepted")
    )
