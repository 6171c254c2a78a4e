"""Merging language-model replies into rule-based entities.

A fill reply may only supply vendor, receipt number and address where the
rules found nothing; a correction reply overwrites any field when it is a
valid payload.  Any reply that cannot be used leaves the entities as they
are.  Replies are parsed natively (``try_parse_json`` and variant type
checks), never in Python.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions.columns import is_json_object, json_object_variant, last_entry, normalize_whitespace, quote_numbers, salvage_json
from billfold.operators.correct import correct_entities
from billfold.schemas import FIELDS, NOTES

FILL_FIELDS = ("vendor_name", "receipt_number", "address")
NOTE_STRINGS = ("field_name", "reason")
NOTE_OPTIONAL = ("original_value", "corrected_value")


def reply_variant(reply: Column) -> Column:
    """The reply's JSON object as a variant: '' means {}, null when unusable."""
    js = F.when(reply == "", F.lit("{}")).otherwise(salvage_json(reply))
    return json_object_variant(js)


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, F.lit(path), "variant"))


def _falsy(v: Column, path: str) -> Column:
    """Python truthiness of a JSON value: null, '', 0, false, [] and {} are falsy."""
    kind = _kind(v, path)
    as_text = F.try_variant_get(v, F.lit(path), "string")
    as_num = F.try_variant_get(v, F.lit(path), "double")
    value = F.to_json(F.try_variant_get(v, F.lit(path), "variant"))
    return (
        kind.isNull()
        | (kind == "VOID")
        | ((kind == "STRING") & (as_text == ""))
        | ((kind == "BOOLEAN") & (as_text == "false"))
        | (kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)") & (as_num == 0))
        | (value == "[]")
        | (value == "{}")
    )


def _as_text(v: Column, written: Column, field: str) -> Column:
    """A reply value as text; numbers as the reply wrote them."""
    kind = _kind(v, f"$.{field}")
    value = F.try_variant_get(v, F.lit(f"$.{field}"), "variant")
    nested = kind.startswith("ARRAY<") | kind.startswith("OBJECT<")
    return F.when(nested, F.to_json(value)).otherwise(last_entry(written, field))


def fill_missing_fields(entities: DataFrame, reply_col: str = "fill_reply") -> DataFrame:
    """Fill empty vendor, receipt number and address from a fill reply.

    A value is taken only when the field is null or '' and the reply value
    is truthy; it is rendered as text and whitespace-normalized.  No note is
    written.  The ``reply_col`` column is consumed.

    The parsed reply and each field's JSON type are computed once, in their
    own projection, and only then compared.  Replies to receipts that lack
    none of the three fields can't change them and aren't parsed.
    """
    empty = reduce(or_, [F.col(f).isNull() | (F.col(f) == "") for f in FILL_FIELDS])
    wanted = entities.withColumn(reply_col, F.when(empty, F.col(reply_col)))
    written = F.map_entries(F.from_json(quote_numbers(salvage_json(F.col(reply_col))), "map<string,string>"))
    parsed = wanted.withColumns({"_fv": reply_variant(F.col(reply_col)), "_fw": written})
    staged = parsed.withColumns(
        {f"_fk_{f}": _falsy(F.col("_fv"), f"$.{f}") for f in FILL_FIELDS}
        | {f"_ft_{f}": _as_text(F.col("_fv"), F.col("_fw"), f) for f in FILL_FIELDS}
    )
    updates = {}
    for f in FILL_FIELDS:
        take = F.col("_fv").isNotNull() & (F.col(f).isNull() | (F.col(f) == "")) & ~F.col(f"_fk_{f}")
        updates[f] = F.when(take, normalize_whitespace(F.col(f"_ft_{f}"))).otherwise(F.col(f))
    temp = ["_fv", "_fw", reply_col] + [f"_fk_{f}" for f in FILL_FIELDS] + [f"_ft_{f}" for f in FILL_FIELDS]
    return staged.withColumns(updates).drop(*temp)


def _note_ok(e: Column) -> Column:
    ok = F.coalesce(F.schema_of_variant(e).startswith("OBJECT<"), F.lit(False))
    for k in NOTE_STRINGS:
        ok = ok & F.coalesce(_kind(e, f"$.{k}") == "STRING", F.lit(False))
    for k in NOTE_OPTIONAL:
        kind = _kind(e, f"$.{k}")
        ok = ok & (kind.isNull() | kind.isin("STRING", "VOID"))
    return ok


def correction_valid(v: Column) -> Column:
    """All-or-nothing validation of a correction payload (a variant column)."""
    ok = v.isNotNull()
    for f in FIELDS:
        kind = _kind(v, f"$.{f}")
        ok = ok & (kind.isNull() | kind.isin("STRING", "VOID"))
    notes_kind = _kind(v, "$.correction_notes")
    notes = F.try_variant_get(v, F.lit("$.correction_notes"), "array<variant>")
    notes_ok = notes_kind.isNull() | (notes_kind.startswith("ARRAY<") & F.forall(notes, _note_ok))
    return F.coalesce(ok & notes_ok, F.lit(False))


def reply_notes(v: Column) -> Column:
    notes = F.coalesce(F.try_variant_get(v, F.lit("$.correction_notes"), "array<variant>"), F.array())
    return F.transform(
        notes,
        lambda e: F.struct(
            F.try_variant_get(e, F.lit("$.field_name"), "string").alias("field_name"),
            F.try_variant_get(e, F.lit("$.original_value"), "string").alias("original_value"),
            F.try_variant_get(e, F.lit("$.corrected_value"), "string").alias("corrected_value"),
            F.try_variant_get(e, F.lit("$.reason"), "string").alias("reason"),
        ),
    ).cast(NOTES)


def apply_corrections(entities: DataFrame, reply_col: str = "correction_reply") -> DataFrame:
    """Overwrite fields from a valid correction reply and append its notes.

    Non-null reply values replace the current ones ('' included) without
    further normalization.  The ``reply_col`` column is consumed.  The reply
    is parsed and validated once per row in its own projection.
    """
    parsed = entities.withColumn("_cv", reply_variant(F.col(reply_col)))
    staged = parsed.withColumns(
        {"_cok": correction_valid(F.col("_cv")), "_cnotes": reply_notes(F.col("_cv"))}
        | {f"_cn_{f}": F.try_variant_get(F.col("_cv"), F.lit(f"$.{f}"), "string") for f in FIELDS}
    )
    valid = F.col("_cok")
    updates = {}
    for f in FIELDS:
        new = F.col(f"_cn_{f}")
        updates[f] = F.when(valid & new.isNotNull(), new).otherwise(F.col(f))
    updates["correction_notes"] = F.when(
        valid, F.concat(F.coalesce(F.col("correction_notes"), F.array().cast(NOTES)), F.col("_cnotes"))
    ).otherwise(F.col("correction_notes"))
    temp = ["_cv", "_cok", "_cnotes", reply_col] + [f"_cn_{f}" for f in FIELDS]
    return staged.withColumns(updates).drop(*temp)


def with_reply_outcome(df: DataFrame, task_col: str = "task", reply_col: str = "reply") -> DataFrame:
    """Add ``outcome``: how the merge rules treat a reply.

    failed_call (no reply), no_json (no JSON object can be cut out or it
    does not parse as one), rejected (a correction that fails validation)
    or usable.
    """
    staged = df.withColumn("_rv", json_object_variant(salvage_json(F.col(reply_col))))
    staged = staged.withColumn("_rok", correction_valid(F.col("_rv")))
    outcome = (
        F.when(F.col(reply_col).isNull(), "failed_call")
        .when(~is_json_object(salvage_json(F.col(reply_col))), "no_json")
        .when((F.col(task_col) == "correction") & ~F.col("_rok"), "rejected")
        .otherwise("usable")
    )
    return staged.withColumn("outcome", outcome).drop("_rv", "_rok")


def _words(text: Column) -> Column:
    """Runs of letters and runs of digits, lower-cased; commas inside numbers don't part them."""
    joined = F.regexp_replace(text, r"(?<=\p{Nd}),(?=\p{Nd})", "")
    return F.regexp_extract_all(F.lower(joined), F.lit(r"(\p{L}+|\p{Nd}+)"), F.lit(1))


def unsupported_model_values(entities: DataFrame) -> DataFrame:
    """Values that model replies put into receipts although the receipt's text lacks some of their words.

    ``entities`` has the rule fields, raw_text, fill_reply and correction_reply
    per image_path and mode.  Dates and times aren't judged, since models may
    write them in another form.
    """
    fields = [f for f in FIELDS if f not in ("date", "time")]
    found = entities.withColumn("found", F.struct(*FIELDS))
    ruled = correct_entities(found).withColumn("ruled", F.struct(*FIELDS)).withColumns({f: F.col(f"found.{f}") for f in FIELDS})
    final = apply_corrections(correct_entities(fill_missing_fields(ruled, "fill_reply")), "correction_reply")
    values = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"), F.col(f"ruled.{f}").alias("by_rule")) for f in fields]
    )
    changed = final.select("image_path", "mode", "raw_text", F.inline(values)).where("value <> '' and not (value <=> by_rule)")
    missing = F.array_sort(F.array_except(_words(F.col("value")), _words(F.coalesce("raw_text", F.lit("")))))
    return changed.select("image_path", "mode", "field", "value", missing.alias("missing_words")).where(F.size("missing_words") > 0)
