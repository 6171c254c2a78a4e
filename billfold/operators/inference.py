"""Model stages as batch jobs: recognizers and language models run in tasks.

The caller passes a *factory*: a picklable zero-argument callable that
builds the model.  Each Python worker builds it once and reuses it for all
its batches.  Failures are caught per row and reported in an ``error``
column, so one bad image or reply never fails the job.  Task retries can
repeat a call, so models should tolerate that; callers who branch on the
output should save it first (see :func:`billfold.storage.write_parquet`).
"""

from __future__ import annotations

import hashlib
import json
import sys
import types
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.operators.extract import clean_lines
from billfold.schemas import FIELDS

# Ship this module's task code with the job so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CACHE_MODULE = "_billfold_worker_models"
MAX_CACHED_MODELS = 4

RECOGNITION_SCHEMA = "image_path string, backend string, response string, error string"
COMPLETION_SCHEMA = "request_id string, response string, error string"

FILL_TARGETS = ("vendor_name", "receipt_number", "address")
FILL_INSTRUCTION = (
    "Fill only the listed receipt fields that are empty, using only text that "
    "appears in the OCR lines. Reply with one JSON object; use null when unsure."
)
CORRECTION_INSTRUCTION = (
    "Correct OCR mistakes in the receipt fields using only the raw text. Reply with "
    "one JSON object holding the eight fields and correction_notes, each note with "
    "field_name, original_value, corrected_value and reason. Keep null when unsure."
)


def _worker_models() -> dict[str, object]:
    """A dict that lives as long as the Python worker process.

    This module's code is shipped to workers by value, so its own globals
    are rebuilt for every task; the cache therefore hangs off a small
    module registered in ``sys.modules``, which the worker keeps between
    tasks.
    """
    holder = sys.modules.get(_CACHE_MODULE)
    if holder is None:
        holder = types.ModuleType(_CACHE_MODULE)
        holder.models = {}
        sys.modules[_CACHE_MODULE] = holder
    return holder.models


def factory_key(factory: Callable[[], object]) -> str:
    """A name for ``factory`` that every task sees the same.

    It is computed once on the driver and shipped as a string: a factory
    re-pickled inside a worker need not give the same bytes.
    """
    return hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()


def _model(key: str, factory: Callable[[], object]):
    """The worker's model for ``factory``, built on first use.

    Only a few models are kept, so a long-lived worker does not pile them up.
    """
    models = _worker_models()
    if key not in models:
        while len(models) >= MAX_CACHED_MODELS:
            models.pop(next(iter(models)))
        models[key] = factory()
    return models[key]


def recognize_images(images: DataFrame, factory: Callable[[], object], backend: str = "custom") -> DataFrame:
    """Run ``factory()`` (called with image bytes and format) over every image.

    ``images`` needs image_path, format and content.  The recognizer returns
    text (for example a JSON transcript); an exception becomes the row's
    error.  Only the three needed columns enter the Python stage.
    """
    key = factory_key(factory)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(key, factory)
        for pdf in batches:
            responses, errors = [], []
            for content, fmt in zip(pdf["content"], pdf["format"]):
                try:
                    responses.append(model(bytes(content) if content is not None else b"", fmt))
                    errors.append(None)
                except Exception as exc:
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame(
                {"image_path": pdf["image_path"], "backend": backend, "response": responses, "error": errors}
            )

    return images.select("image_path", "format", "content").mapInPandas(run, RECOGNITION_SCHEMA)


def build_requests(entities: DataFrame, keys=("image_path", "mode")) -> DataFrame:
    """One fill and one correction request per receipt, as JSON text.

    ``entities`` needs the eight fields, raw_text and the OCR ``lines``.
    A fill request is marked ``needed`` only when a target field is empty,
    so callers can skip calls that cannot change anything.
    """
    current = F.struct(*[F.col(f) for f in FIELDS])
    empty = F.filter(
        F.array(*[F.when(F.coalesce(F.col(f), F.lit("")) == "", f) for f in FILL_TARGETS]), lambda f: f.isNotNull()
    )
    fill = F.to_json(
        F.struct(
            F.lit(FILL_INSTRUCTION).alias("instruction"),
            empty.alias("wanted"),
            current.alias("known"),
            F.array_join(clean_lines(F.col("lines")), "\n").alias("receipt"),
        ),
        {"ignoreNullFields": "false"},
    )
    correction = F.to_json(
        F.struct(F.lit(CORRECTION_INSTRUCTION).alias("instruction"), current.alias("known"), F.col("raw_text").alias("receipt")),
        {"ignoreNullFields": "false"},
    )
    rows = F.array(
        F.struct(F.lit("fill").alias("task"), fill.alias("request"), (F.size(empty) > 0).alias("needed")),
        F.struct(F.lit("correction").alias("task"), correction.alias("request"), F.lit(True).alias("needed")),
    )
    out = entities.select(*keys, F.inline_outer(rows))
    return out.select(
        F.concat_ws("|", *[F.col(k) for k in keys], F.col("task")).alias("request_id"), *keys, "task", "request", "needed"
    )


def complete_requests(requests: DataFrame, factory: Callable[[], object], concurrency: int | None = None) -> DataFrame:
    """Get one reply per request from ``factory()`` (called with the request text).

    An empty reply stands for ``{}``.  ``concurrency`` bounds the number of
    tasks calling the model at once.
    """
    key = factory_key(factory)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(key, factory)
        for pdf in batches:
            responses, errors = [], []
            for req in pdf["request"]:
                try:
                    reply = model(req)
                    responses.append("{}" if reply in (None, "") else (reply if isinstance(reply, str) else json.dumps(reply)))
                    errors.append(None)
                except Exception as exc:
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"request_id": pdf["request_id"], "response": responses, "error": errors})

    narrow = requests.select("request_id", "request")
    if concurrency:
        narrow = narrow.repartition(concurrency)
    return narrow.mapInPandas(run, COMPLETION_SCHEMA)
