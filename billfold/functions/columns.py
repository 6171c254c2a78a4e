"""Native column expressions for cleaning receipt values.

All of these stay inside the JVM.  Patterns are Java regular expressions;
where Java and Python disagree on a character class the class is spelled
out explicitly (see the whitespace and word-boundary classes below).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billfold.schemas import MONEY_FIELDS, TEXT_FIELDS

# Unicode whitespace as Python's str.isspace() sees it: Java's Unicode \s
# plus the four information separators U+001C..U+001F.
WS = r"[\s\x1c-\x1f]"
WS_RUN = r"(?U)" + WS + r"+"
WS_EDGES = r"(?U)^" + WS + r"+|" + WS + r"+$"

# Every line break that str.splitlines() honours; CRLF counts once.
LINE_BREAK = r"\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"

# Characters that count as word characters for a word boundary.
WORD = r"[\p{L}\p{N}_]"
NOT_AFTER_WORD = r"(?<!" + WORD + r")"
NOT_BEFORE_WORD = r"(?!" + WORD + r")"

# Date layouts searched by the normalizer: year first, then day first.
YEAR_FIRST = r"([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})"
DAY_FIRST = r"([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{2,4})"

# A plain decimal number as Python's float() accepts it after cleaning.
DECIMAL_BODY = r"-?([0-9]+\.?[0-9]*|\.[0-9]+)"

# Marks a value that an earlier replacement step already rewrote.
SENTINEL = "\u0001"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim Unicode whitespace at both ends, keeping inner runs."""
    return F.regexp_replace(_col(c), WS_EDGES, "")


def normalize_whitespace(c) -> Column:
    """Collapse every run of Unicode whitespace to one space and trim.

    Null stays null and a blank value becomes ''.
    """
    return F.trim(F.regexp_replace(_col(c), WS_RUN, " "))


def normalize_text(c) -> Column:
    """Whitespace-normalize, then lowercase, for vendor and address."""
    return F.lower(normalize_whitespace(c))


def split_lines(c) -> Column:
    """Split text at every line break; a trailing break leaves a final ''."""
    return F.split(_col(c), LINE_BREAK, -1)


def normalize_currency(c) -> Column:
    """Normalize a money string to a two-decimal number, or null.

    Keeps ASCII digits, '.', ',' and '-'.  With several dots, commas and
    every dot but the last are dropped before the last dot and a comma
    after it makes the value unparseable; otherwise all commas are dropped.
    The result is parsed as a double and printed with two decimals,
    rounding the binary value the way Python's format does.

    Written as a chain of replacements that each read the previous step
    once, so nesting it inside other expressions never duplicates work.
    """
    kept = F.regexp_replace(_col(c), r"[^0-9.,\-]", "")
    marked = F.regexp_replace(kept, r"^(?=[^.]*\.[^.]*\.)", SENTINEL)
    head_done = F.regexp_replace(marked, r"[.,](?=.*\.)", "")
    poisoned = F.regexp_replace(head_done, "^" + SENTINEL + r".*,.*$", "x")
    cleaned = F.regexp_replace(F.regexp_replace(poisoned, ",", ""), "^" + SENTINEL, "")
    checked = F.regexp_replace(cleaned, r"^(?!" + DECIMAL_BODY + r"$).*$", "x")
    return two_decimals(checked.try_cast("double"))


def two_decimals(x: Column) -> Column:
    """A double printed with exactly two decimals, as Python's '.2f' does."""
    return F.call_function("format_number", x, F.lit("0.00"))


def normalize_date(c) -> Column:
    """Normalize a date to YYYY-MM-DD without a calendar check.

    The whitespace-normalized text is searched for a year-first date, then
    a day-first one (two- or three-digit years get the prefix '20'); month
    and day are zero-padded to two digits.  With neither, the normalized
    text itself is returned; blank gives null.

    Each step is one replacement over the previous one: a match is
    rewritten to a marked `year|0month|0day` form that later steps pad.
    """
    text = normalize_whitespace(c)
    year_first = F.regexp_replace(text, r"^(?s).*?" + YEAR_FIRST + r".*$", SENTINEL + "$1|0$2|0$3")
    day_first = F.regexp_replace(
        year_first, "^(?!" + SENTINEL + r")(?s).*?" + DAY_FIRST + r".*$", SENTINEL + "$3|0$2|0$1"
    )
    century = F.regexp_replace(day_first, "^" + SENTINEL + r"([0-9]{2,3})\|", SENTINEL + "20$1|")
    padded = F.regexp_replace(
        century, "^" + SENTINEL + r"([0-9]+)\|0?([0-9]{2})\|0?([0-9]{2})$", "$1-$2-$3"
    )
    return F.nullif(padded, F.lit(""))


def normalize_for_field(field: str, c) -> Column:
    """The normalizer a field is scored with: money, date, text or plain."""
    if field in MONEY_FIELDS:
        return normalize_currency(c)
    if field == "date":
        return normalize_date(c)
    if field in TEXT_FIELDS:
        return normalize_text(c)
    return normalize_whitespace(c)


def salvage_json(c) -> Column:
    """Cut a reply from its first '{' through its last '}', or null."""
    return F.regexp_substr(_col(c), F.lit(r"(?s)\{.*\}"))


def is_single_json_value(c) -> Column:
    """True when the text holds one JSON value and nothing after it.

    The variant parser stops after the first value, so text like
    '{"a": 1} tail }' would pass it.  Wrapped in brackets, such text is no
    longer a valid array, or is an array of more than one element.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), _col(c), F.lit("]"))) == 1, F.lit(False))


# Everything up to the next number outside strings, then that number.
BARE_NUMBER = r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*)'


def quote_numbers(c) -> Column:
    """JSON text with every number in quotes, so that parsing keeps its digits as written."""
    return F.regexp_replace(_col(c), BARE_NUMBER, '$1"$2"')


def last_entry(entries: Column, key: str) -> Column:
    """Value of the last map entry under ``key``, or null."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == key), F.lit(-1))["value"]


def _last_of_repeated_keys(c: Column) -> Column:
    """A JSON object as a variant, each repeated key with its last value."""
    entries = F.map_entries(F.from_json(c, "map<string,variant>", {"allowSingleQuotes": "false"}))
    keys = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    last = F.transform(keys, lambda k: F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"])
    return F.to_variant_object(F.map_from_arrays(keys, last))


def json_object_variant(c) -> Column:
    """The text as a variant when it is exactly one JSON object, else null.

    The variant parser refuses objects with repeated keys; those are read entry by entry.
    """
    v = F.coalesce(F.try_parse_json(_col(c)), _last_of_repeated_keys(_col(c)))
    return F.when(F.schema_of_variant(v).startswith("OBJECT<") & is_single_json_value(c), v)


def is_json_object(c) -> Column:
    """True when the text is one JSON object and nothing else; keys may repeat at any depth."""
    parsed = F.from_json(_col(c), "map<string,string>", {"allowSingleQuotes": "false"})
    return F.coalesce(parsed.isNotNull() & F.ltrim(_col(c)).startswith("{") & is_single_json_value(c), F.lit(False))
