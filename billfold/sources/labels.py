"""Ground-truth label files: JSON objects, `key: value` text or free text.

Each file is decoded, classified and parsed row by row in a few chained
projections, so no step runs twice; key/value pairs are kept as an ordered
array per file, so no shuffle is needed to resolve repeated keys or aliases.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions.columns import NOT_AFTER_WORD, NOT_BEFORE_WORD, is_single_json_value, quote_numbers, split_lines, strip_ws
from billfold.schemas import FIELDS
from billfold.sources.files import label_listing
from billfold.sources.paths import FOLDERS, decode_text, extension, split_of, stem

# Label keys that name a canonical field under another name.
KEY_ALIASES = {
    "company": "vendor_name",
    "vendor": "vendor_name",
    "seller": "vendor_name",
    "invoice_no": "receipt_number",
    "receipt_no": "receipt_number",
    "receipt_num": "receipt_number",
    "datetime": "date",
    "amount": "total",
    "grand_total": "total",
}

LABEL_KEYS = FIELDS + ("raw_text",)

# In free-text labels: the first amount after the whole word "total".
FREE_TEXT_TOTAL = (
    r"(?i)" + NOT_AFTER_WORD + r"total" + NOT_BEFORE_WORD + r"[^0-9]*([0-9]+(?:[.,][0-9]{2})?)"
)

JSON_MAP_OPTIONS = {"allowSingleQuotes": "false"}

PAIR_TYPE = "array<struct<pos:int,key:string,value:string>>"


def _dedupe_pairs(pairs: Column) -> Column:
    """Keep one pair per key at its first position, with its last value."""
    indexed = F.transform(pairs, lambda p, i: F.struct(i.alias("i"), p["key"].alias("key"), p["value"].alias("value")))
    firsts = F.filter(
        indexed,
        lambda p: ~F.exists(F.slice(indexed, 1, p["i"]), lambda q: q["key"] == p["key"]),
    )
    return F.transform(
        firsts,
        lambda p, j: F.struct(
            j.alias("pos"),
            p["key"].alias("key"),
            F.element_at(F.filter(indexed, lambda q: q["key"] == p["key"]), -1)["value"].alias("value"),
        ),
    ).cast(PAIR_TYPE)


def parse_json_map(text: Column) -> Column:
    """The text as a JSON object of string values, or null."""
    return F.from_json(text, "map<string,string>", JSON_MAP_OPTIONS)


def json_pairs(parsed: Column, text: Column) -> Column:
    """Top-level key/value pairs of a parsed JSON object in document order.

    Strings are kept as they are, numbers and booleans in JSON form, nested
    values as compact JSON.  Numbers have no needless zeros and no exponent,
    unless they are written with one.  Repeated keys are not yet resolved.
    """
    written = F.map_entries(parse_json_map(quote_numbers(text)))

    def pair(entry: Column, as_written: Column) -> Column:
        exponent = entry["value"].rlike(r"^-?[0-9.]+E-?[0-9]+$")
        value = F.when(exponent, F.regexp_replace(as_written["value"], r"^(-?[0-9]+\.[0-9]+?)0+$", "$1")).otherwise(entry["value"])
        return F.struct(entry["key"].alias("key"), value.alias("value"))

    return F.zip_with(F.map_entries(parsed), written, pair)


def is_object_text(stripped: Column, parsed: Column) -> Column:
    """True when the trimmed text is a JSON object and nothing else."""
    braced = parsed.isNotNull() & stripped.startswith("{") & stripped.endswith("}")
    return F.coalesce(braced & is_single_json_value(stripped), F.lit(False))


def kv_pairs(stripped: Column) -> Column:
    """`key: value` pairs of every line holding a colon, both sides trimmed.

    Repeated keys are not yet resolved.
    """
    lines = F.filter(split_lines(stripped), lambda l: l.contains(":"))
    return F.transform(
        lines,
        lambda l: F.struct(
            strip_ws(F.split(l, ":", 2).getItem(0)).alias("key"),
            strip_ws(F.split(l, ":", 2).getItem(1)).alias("value"),
        ),
    )


def free_text_lines(stripped: Column) -> Column:
    return F.filter(F.transform(split_lines(stripped), strip_ws), lambda l: l != "")


def classify(path: Column, stripped: Column, parsed: Column) -> Column:
    """Label format: json_object, key_value, free_text, blank or error."""
    ext = extension(path)
    obj = is_object_text(stripped, parsed)
    has_colon = F.exists(split_lines(stripped), lambda l: l.contains(":"))
    return (
        F.when(ext == "json", F.when(obj, "json_object").otherwise("error"))
        .when(stripped == "", "blank")
        .when(obj, "json_object")
        .when(has_colon, "key_value")
        .otherwise("free_text")
    )


def canonical_key(key: Column) -> Column:
    k = F.lower(strip_ws(key))
    aliases = F.create_map(*[F.lit(x) for x in chain.from_iterable(KEY_ALIASES.items())])
    return F.coalesce(aliases[k], k)


def keeps_value(value: Column) -> Column:
    return value.isNotNull() & (strip_ws(value) != "") & ~value.isin("[]", "{}")


def resolved_pairs(pairs: Column) -> Column:
    """Pairs that keep a value, each with the canonical field its key names."""
    kept = F.filter(pairs, lambda p: keeps_value(p["value"]))
    return F.transform(kept, lambda p: F.struct(canonical_key(p["key"]).alias("field"), p["value"].alias("value")))


def last_value(resolved: Column, field: str) -> Column:
    """Raw value of the last resolved pair for ``field``, or null."""
    return F.try_element_at(F.filter(resolved, lambda r: r["field"] == field), F.lit(-1))["value"]


def parsed_labels(label_files: DataFrame) -> DataFrame:
    """Every label file with format, pairs and free-text parts, unfiltered.

    Each step is its own projection, so a file's text is decoded, trimmed
    and parsed as JSON once, not once per use.
    """
    decoded = label_files.select("label_path", "modified_at", decode_text("content").alias("text"))
    prepared = decoded.select(
        "label_path",
        "modified_at",
        "text",
        strip_ws(F.col("text")).alias("_stripped"),
        parse_json_map(F.col("text")).alias("_json"),
    )
    classified = prepared.select(
        "*", classify(F.col("label_path"), F.col("_stripped"), F.col("_json")).alias("label_format")
    )
    raw = classified.select(
        "label_path",
        "modified_at",
        "text",
        "label_format",
        F.when(F.col("label_format") == "json_object", json_pairs(F.col("_json"), F.col("text")))
        .when(F.col("label_format") == "key_value", kv_pairs(F.col("_stripped")))
        .alias("_raw_pairs"),
        F.when(F.col("label_format") == "free_text", free_text_lines(F.col("_stripped"))).alias("free_lines"),
    )
    return raw.select(
        "label_path",
        "modified_at",
        "text",
        "label_format",
        _dedupe_pairs(F.col("_raw_pairs")).alias("pairs"),
        "free_lines",
    )


def with_fields(parsed: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns, label_format and the canonical label fields.

    The raw last value of each field is picked in one projection and
    trimmed in the next, so each is computed once.
    """
    free_raw = F.array_join("free_lines", "\n")
    staged = parsed.select(
        *keep,
        "label_format",
        "free_lines",
        F.when(F.col("label_format").isin("json_object", "key_value"), resolved_pairs(F.col("pairs"))).alias(
            "_resolved"
        ),
        F.when(free_raw != "", free_raw).alias("_free_raw"),
        F.nullif(F.regexp_extract(free_raw, FREE_TEXT_TOTAL, 1), F.lit("")).alias("_free_total"),
    ).select(
        *keep,
        "label_format",
        "free_lines",
        "_free_raw",
        "_free_total",
        *[strip_ws(last_value(F.col("_resolved"), f)).alias(f"_v_{f}") for f in LABEL_KEYS],
    )
    out = []
    for f in LABEL_KEYS:
        if f == "vendor_name":
            free = F.try_element_at("free_lines", F.lit(1))
        elif f == "total":
            free = F.col("_free_total")
        elif f == "raw_text":
            free = F.col("_free_raw")
        else:
            free = F.lit(None).cast("string")
        from_pairs = F.when(F.col(f"_v_{f}") != "", F.col(f"_v_{f}"))
        out.append(
            F.when(F.col("label_format") == "free_text", free)
            .when(F.col("label_format").isin("json_object", "key_value"), from_pairs)
            .cast("string")
            .alias(f)
        )
    return staged.select(*keep, "label_format", *out)


def read_json_labels(label_files: DataFrame) -> DataFrame:
    """Raw key/value rows of JSON-object labels; bad .json files give an error row."""
    parsed = parsed_labels(label_files.where(extension("label_path").isin("json", "txt")))
    pairs = parsed.where(F.col("label_format") == "json_object").select(
        "label_path", F.explode_outer("pairs").alias("p")
    ).where(F.col("p").isNotNull()).select(
        "label_path",
        F.col("p.pos").alias("pos"),
        F.col("p.key").alias("key"),
        F.col("p.value").alias("value"),
        F.lit(None).cast("string").alias("error"),
    )
    errors = parsed.where(F.col("label_format") == "error").select(
        "label_path",
        F.lit(0).alias("pos"),
        F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("string").alias("value"),
        F.lit("label file does not hold a JSON object").alias("error"),
    )
    return pairs.unionByName(errors)


def read_kv_labels(label_files: DataFrame) -> DataFrame:
    """Raw `key: value` rows of colon-separated .txt labels, in file order."""
    parsed = parsed_labels(label_files.where(extension("label_path") == "txt"))
    return parsed.where(F.col("label_format") == "key_value").select(
        "label_path", F.explode_outer("pairs").alias("p")
    ).where(F.col("p").isNotNull()).select("label_path", F.col("p.pos").alias("pos"), F.col("p.key").alias("key"), F.col("p.value").alias("value"))


def read_freetext_labels(label_files: DataFrame) -> DataFrame:
    """Vendor, total and raw text of unstructured .txt labels."""
    parsed = parsed_labels(label_files.where(extension("label_path") == "txt"))
    raw = F.array_join("free_lines", "\n")
    total = F.regexp_extract(raw, FREE_TEXT_TOTAL, 1)
    return parsed.where(F.col("label_format") == "free_text").select(
        "label_path",
        F.try_element_at("free_lines", F.lit(1)).alias("vendor_name"),
        F.when(total != "", total).alias("total"),
        raw.alias("raw_text"),
    )


def canonicalize_labels(label_files: DataFrame) -> DataFrame:
    """One row per JSON-object or key/value label with its canonical fields."""
    parsed = parsed_labels(label_files.where(extension("label_path").isin("json", "txt")))
    objects = parsed.where(F.col("label_format").isin("json_object", "key_value"))
    return with_fields(objects, "label_path").drop("label_format")


def label_table(label_files: DataFrame, split: str = "test", folder: str | None = FOLDERS.labels) -> DataFrame:
    """All label files of a split, classified and parsed, errors included."""
    parsed = parsed_labels(label_listing(label_files, split, folder))
    return with_fields(parsed, "label_path", "modified_at").select(
        "label_path",
        F.lit(split).alias("split"),
        stem("label_path").alias("stem"),
        "label_format",
        "modified_at",
        *LABEL_KEYS,
        F.when(F.col("label_format") == "error", F.lit("label file does not hold a JSON object")).alias("error"),
    )


def split_label_table(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(labels, quarantine)`` of a :func:`label_table`.

    The quarantine has label_path, split, stem and error.
    """
    labels = table.where(F.col("label_format") != "error").select(
        "label_path", "split", "stem", "label_format", *LABEL_KEYS
    )
    quarantine = table.where(F.col("label_format") == "error").select("label_path", "split", "stem", "error")
    return labels, quarantine


def ingest_labels(label_files: DataFrame, split: str = "test") -> tuple[DataFrame, DataFrame]:
    """Parsed labels of a split and the quarantine of files that failed.

    Returns ``(labels, quarantine)``; the quarantine has label_path, split,
    stem and error.
    """
    return split_label_table(label_table(label_files, split))


__all__ = [
    "canonicalize_labels",
    "ingest_labels",
    "label_table",
    "split_label_table",
    "read_freetext_labels",
    "read_json_labels",
    "read_kv_labels",
    "split_of",
]
