"""Deterministic normalization of extracted fields, with an audit trail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions.columns import normalize_currency, normalize_date, normalize_whitespace
from billfold.schemas import FIELDS, NOTES

# Reason written to the audit trail for each field's normalization.
CORRECTION_REASONS = {
    "vendor_name": "Whitespace cleanup",
    "receipt_number": "Whitespace cleanup",
    "date": "Date normalization",
    "time": "Time cleanup",
    "total": "Currency normalization",
    "subtotal": "Currency normalization",
    "tax": "Currency normalization",
    "address": "Whitespace cleanup",
}


def corrected_value(field: str, c: Column) -> Column:
    """Currency for money, day-first dates, whitespace for the rest; case kept."""
    if field in ("total", "subtotal", "tax"):
        return normalize_currency(c)
    if field == "date":
        return normalize_date(c)
    return normalize_whitespace(c)


def audit_notes(before: dict[str, Column], after: dict[str, Column]) -> Column:
    """One note per field whose value changed, null-safe, in field order."""
    notes = F.array(
        *[
            F.when(
                ~before[f].eqNullSafe(after[f]),
                F.struct(
                    F.lit(f).alias("field_name"),
                    before[f].alias("original_value"),
                    after[f].alias("corrected_value"),
                    F.lit(CORRECTION_REASONS[f]).alias("reason"),
                ),
            )
            for f in FIELDS
        ]
    )
    return F.filter(notes, lambda n: n.isNotNull()).cast(NOTES)


def correct_entities(entities: DataFrame) -> DataFrame:
    """Normalize the eight fields and replace correction_notes by the trail.

    Every other column passes through unchanged.
    """
    before = {f: F.col(f) for f in FIELDS}
    after = {f: corrected_value(f, F.col(f)) for f in FIELDS}
    staged = entities.withColumns({f"_new_{f}": after[f] for f in FIELDS})
    new = {f: F.col(f"_new_{f}") for f in FIELDS}
    return staged.withColumn("correction_notes", audit_notes(before, new)).withColumns(
        {f: F.col(f"_new_{f}") for f in FIELDS}
    ).drop(*[f"_new_{f}" for f in FIELDS])


def correction_audit(entities: DataFrame, keys=("image_path", "backend")) -> DataFrame:
    """Rows of the audit trail: one per receipt and changed field, with seq."""
    corrected = correct_entities(entities)
    return corrected.select(*keys, F.posexplode_outer("correction_notes").alias("seq", "n")).where(F.col("n").isNotNull()).select(
        *keys,
        F.col("seq").cast("int").alias("seq"),
        F.col("n.field_name").alias("field_name"),
        F.col("n.original_value").alias("original_value"),
        F.col("n.corrected_value").alias("corrected_value"),
        F.col("n.reason").alias("reason"),
    )
