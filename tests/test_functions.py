"""Column normalizers and the fuzzy score on hand-derived cases."""

import pytest
from pyspark.sql import functions as F

from billfold.functions import (
    normalize_currency,
    normalize_date,
    normalize_text,
    normalize_whitespace,
    salvage_json,
)
from billfold.functions.fuzzy import fuzzy_score, lcs_length_py


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()
    return [r["o"] for r in rows]


CURRENCY = [
    ("RM 1,234.50", "1234.50"),
    ("1.234.56", "1234.56"),
    ("12,50", "1250.00"),
    ("1.234,56", "1.23"),
    ("1.234.567,89", None),
    ("Rs. 100", "0.10"),
    ("12.50.", "1250.00"),
    ("-3", "-3.00"),
    ("2.675", "2.67"),
    ("12.50-", None),
    ("N/A", None),
    ("", None),
    (None, None),
    ("$12.5", "12.50"),
    ("0.125", "0.12"),
    (".5", "0.50"),
]


def test_normalize_currency(spark):
    assert _apply(spark, normalize_currency, [c[0] for c in CURRENCY]) == [c[1] for c in CURRENCY]


DATES = [
    ("2024/2/1", "2024-02-01"),
    ("1-2-24", "2024-02-01"),
    ("on 01/02/2024 10:30", "2024-02-01"),
    ("12/25/2024", "2024-25-12"),
    ("03/10/98", "2098-10-03"),
    ("1/2/123", "20123-02-01"),
    ("20123-02-01", "0123-02-01"),
    ("5  MAR 2018", "5 MAR 2018"),
    ("   ", None),
    ("", None),
    (None, None),
    ("2024-06-19", "2024-06-19"),
    ("19/06/2026 x 2026-01-02", "2026-01-02"),
]


def test_normalize_date(spark):
    assert _apply(spark, normalize_date, [d[0] for d in DATES]) == [d[1] for d in DATES]


def test_normalize_whitespace_and_text(spark):
    values = ["  a\t b c\u001cd\n", "", "   ", None, "ÄB  C"]
    assert _apply(spark, normalize_whitespace, values) == ["a b c d", "", "", None, "ÄB C"]
    assert _apply(spark, normalize_text, values) == ["a b c d", "", "", None, "äb c"]


def test_salvage_json(spark):
    values = ["Sure! {\"a\": 1}\nthanks", "no json", "} {", "```json\n{\"a\": {\"b\": 2}}\n```", None]
    assert _apply(spark, salvage_json, values) == ['{"a": 1}', None, None, '{"a": {"b": 2}}', None]


def test_json_object_check_agrees_with_python(spark):
    import json

    from billfold.functions.columns import is_json_object

    values = ['{"a": 1}', "{}", '{"a": 1}}', '{"a": 1} x }', '{"a": "}"} tail }', '{"a": 1},{"b": 2}',
              '{"a": [1, {"b": "]"}]}', "[1]", '"text"', "{'a': 1}", ""]

    def python(v):
        try:
            return isinstance(json.loads(v), dict)
        except ValueError:
            return False

    assert _apply(spark, is_json_object, values) == [python(v) for v in values]


def _brute_lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize(
    "a,b",
    [("", ""), ("abc", ""), ("abc", "abc"), ("abcbdab", "bdcaba"), ("market street", "123 market st"), ("ab", "ba")],
)
def test_lcs_matches_brute_force(a, b):
    assert lcs_length_py(a, b) == _brute_lcs(a, b)


def test_fuzzy_score(spark):
    rows = [
        ("acme store", "acme store"),
        ("123 market street", "123 market street"),
        ("store acme", "acme store"),
        (None, "x"),
        ("", ""),
        ("", "a"),
        ("acme store, 123 market street, receipt no: inv-12345", "123 market street"),
    ]
    df = spark.createDataFrame(rows, "p string, t string")
    got = [r[0] for r in df.select(fuzzy_score("address", "p", "t")).collect()]
    assert got[0] == 100.0 and got[1] == 100.0 and got[2] == 100.0
    assert got[3] == 0.0 and got[4] == 100.0 and got[5] == 0.0
    assert got[6] == pytest.approx(200 * 17 / 69)
    other = [r[0] for r in df.select(fuzzy_score("total", "p", "t")).collect()]
    assert other[:4] == [100.0, 100.0, 0.0, 0.0]
