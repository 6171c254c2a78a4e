"""Pack tokenized documents into training sequences of equal attention cost.

Training time of a sequence has a part that grows with its tokens and one that
grows with the square of each document's length, since attention stays inside
a document.  Packing by length alone leaves some sequences far dearer than
others.  Here every piece has an estimated cost, and pieces go in descending
order to the sequence that has cost least so far and still has room.

Tokenizing and packing happen in one pass over the texts, without a shuffle:
each task packs its own documents in pools of a few hundred sequences and
carries what is left over to its next pool.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

CAPACITY = 4096
END_OF_TEXT = 2
#: Cost of a piece of n tokens: n + n * n / QUADRATIC_TOKENS.
QUADRATIC_TOKENS = 8192.0
_POOL_TOKENS = 1 << 20
_CACHED_WORDS = 300_000
#: Characters that Python splits at but the tokenizers count as text.
_NOT_BLANK = "\x1c\x1d\x1e\x1f"


_token_id = attrgetter("id")


class _WordIds(dict):
    """Token ids of white-space words, looked up or encoded when first seen.

    Words of plain letters, digits and punctuation are cut where the tokenizer
    cuts them and go straight to its model; all others take its full path.
    Words seen again move on when the cache starts anew, so its size is bounded
    and frequent words stay.
    """

    _PLAIN = re.compile(r"[!-&(-;=-~À-ÖØ-öø-ÿ]+")
    _PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.before: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.before = dict(self)
            self.clear()
        ids = self.before.get(word)
        if ids is None:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        if not self._PLAIN.fullmatch(word):
            return whole_ids(self.tokenizer, word)
        parts = self._PARTS.findall(word.lower())
        if parts != [word]:
            return b"".join([self[p] for p in parts])
        if not word.isascii():
            word = self.bytes.pre_tokenize_str(word)[0][0]
        return array("I", map(_token_id, self.model.tokenize(word))).tobytes()


def whole_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class _Encoder:
    """Token ids of texts, by words if the tokenizer drops white space and folds case."""

    _PROBE = "Ab cd,\n12 DÉJÀ vu--x9! (Straße) don't  a.b\tE"

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = _WordIds(self.tokenizer)
        try:
            self.by_word = self._by_words(self._PROBE) == whole_ids(self.tokenizer, self._PROBE)
        except Exception:  # a model that can't take bare words
            self.by_word = False

    def _by_words(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split()))

    def encode(self, text: str) -> bytes:
        if self.by_word and not any(c in text for c in _NOT_BLANK):
            return self._by_words(text)
        return whole_ids(self.tokenizer, text)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def piece_cost(tokens: np.ndarray | int) -> np.ndarray | float:
    return tokens + tokens * tokens / QUADRATIC_TOKENS


def assign(lengths: np.ndarray, capacities: np.ndarray) -> tuple[list[tuple[int, int, int, int, int]], np.ndarray]:
    """Spread documents over sequences: pieces (document, start, length, sequence, offset).

    Descending documents go to the sequence of lowest cost that has room for
    the whole.  When none has, the cheapest one that isn't full takes what fits
    and the rest is placed next.  Also returns how much of each document was placed.
    """
    used, cost = np.zeros(len(capacities), dtype=np.int64), np.zeros(len(capacities))
    placed = np.zeros(len(lengths), dtype=np.int64)
    pieces = []
    for document in np.argsort(-lengths, kind="stable").tolist():
        while placed[document] < lengths[document]:
            room = capacities - used
            rest = int(lengths[document] - placed[document])
            fits = room >= min(rest, int(capacities.max(initial=0)))
            fits = fits if fits.any() else room > 0
            if not fits.any():
                return pieces, placed
            sequence = int(np.where(fits, cost, np.inf).argmin())
            length = min(rest, int(room[sequence]))
            pieces.append((document, int(placed[document]), length, sequence, int(used[sequence])))
            used[sequence] += length
            cost[sequence] += piece_cost(length)
            placed[document] += length
    return pieces, placed


def powers_of_two(total: int) -> np.ndarray:
    """Distinct powers of two that add up to ``total``, largest first."""
    return np.array([1 << b for b in reversed(range(total.bit_length())) if total >> b & 1], dtype=np.int64)


class _Packer:
    """Waiting documents of one task; ``pack`` turns them into rows."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.waiting: list[tuple[object, int, int, bytes]] = []  # id, tokens in the document, start, ids
        self.tokens = 0

    def add(self, key: object, ids: bytes) -> None:
        self.waiting.append((key, len(ids) // 4, 0, ids))
        self.tokens += len(ids) // 4

    def pack(self, last: bool) -> list[tuple]:
        """Full sequences; at the last call also the rest, in sequences that need no padding."""
        capacities = np.full(self.tokens // self.capacity, self.capacity, dtype=np.int64)
        rows = self._fill(capacities)
        return rows + self._fill(powers_of_two(self.tokens)) if last else rows

    def _fill(self, capacities: np.ndarray) -> list[tuple]:
        pieces, placed = assign(np.array([len(w[3]) // 4 for w in self.waiting], dtype=np.int64), capacities)
        rows = []
        for document, start, length, sequence, offset in pieces:
            key, total, before, ids = self.waiting[document]
            rows.append(
                (key, before + start, length, ids[4 * start : 4 * (start + length)], total, self.next_sequence + sequence, offset)
            )
        self.waiting = [
            (key, total, before + int(done), ids[4 * int(done) :])
            for (key, total, before, ids), done in zip(self.waiting, placed)
            if 4 * done < len(ids)
        ]
        self.tokens -= int(placed.sum())
        self.next_sequence += len(capacities)
        return rows


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_of_text: int = END_OF_TEXT
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit numbers.
    Each document ends with ``end_of_text``.  Sequences are full, but for the
    last of each task, whose lengths are powers of two.

    A null or empty text gives the one token ``end_of_text``.  Repeated rows are
    packed as documents of their own.  An empty table gives an empty table.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_of_text], dtype="<u4").tobytes()
    kind = dict(docs.dtypes)["doc_id"]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        id_type = None

        def table(rows: list[tuple]) -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            id_type = batch.column("doc_id").type
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for key, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    packer.add(key, encoder.encode(text or "") + end)
                if packer.tokens >= _POOL_TOKENS:
                    yield table(packer.pack(last=False))
        if packer.waiting:
            yield table(packer.pack(last=True))

    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(packed, schema)
