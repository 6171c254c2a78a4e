"""Token-sorted character similarity between a prediction and its label.

The score is ``200 * L / (len(a) + len(b))`` where ``a`` and ``b`` are the
whitespace tokens of each side sorted by code point and joined by single
spaces, and ``L`` is the length of their longest common subsequence of
characters.  Sorting, joining, lengths and the shortcuts for equal, empty
and null sides are native expressions; only ``L`` for unequal pairs is
computed in an Arrow-batched pandas UDF, with a bit-parallel algorithm.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billfold.functions.columns import WS_RUN
from billfold.schemas import TEXT_FIELDS

# Ship this module's UDF code with the task so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lcs_length_py(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings.

    Bit-parallel: one big-integer step per character of ``b``.
    """
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


@F.pandas_udf(T.IntegerType())
def lcs_length(a: pd.Series, b: pd.Series) -> pd.Series:
    """Vectorized wrapper: null when either side is null."""
    out = [
        None if (x is None or y is None) else lcs_length_py(x, y)
        for x, y in zip(a.tolist(), b.tolist())
    ]
    return pd.Series(out, dtype="Int32")


def token_sort(c) -> Column:
    """Split on whitespace, sort tokens by code point, join with spaces."""
    c = F.col(c) if isinstance(c, str) else c
    tokens = F.filter(F.split(c, WS_RUN, -1), lambda t: t != "")
    return F.array_join(F.array_sort(tokens), " ")


def sorted_similarity(a: Column, b: Column) -> Column:
    """0-100 similarity of two token-sorted strings (columns, not expressions).

    Equal sides score 100 without a Python call; so do two empty sides.
    Only unequal, non-empty pairs reach the UDF.
    """
    total = F.length(a) + F.length(b)
    need_udf = (a != b) & (F.length(a) > 0) & (F.length(b) > 0)
    lcs = lcs_length(F.when(need_udf, a), F.when(need_udf, b))
    return (
        F.when(a == b, F.lit(100.0))
        .when(total == 0, F.lit(100.0))
        .when(~need_udf, F.lit(0.0))
        .otherwise(F.lit(200.0) * lcs / total)
    )


def similarity(predicted: Column, truth: Column) -> Column:
    """0-100 token-sort similarity of two non-null strings."""
    return sorted_similarity(token_sort(predicted), token_sort(truth))


def fuzzy_score(field: str, predicted, truth) -> Column:
    """Fuzzy score for one field: 0 with a null side, 100/0 by equality
    except for vendor and address, which use :func:`similarity`."""
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    t = F.col(truth) if isinstance(truth, str) else truth
    both = p.isNotNull() & t.isNotNull()
    if field in TEXT_FIELDS:
        score = similarity(p, t)
    else:
        score = F.when(p == t, F.lit(100.0)).otherwise(F.lit(0.0))
    return F.when(both, score).otherwise(F.lit(0.0)).cast("double")
