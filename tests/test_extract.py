"""Rule extraction on hand-derived receipts."""

import pytest

from billfold.operators.correct import correct_entities, correction_audit

ACME = ["ACME STORE", "123 Market Street", "Receipt No: INV-12345", "Date: 01/02/2024", "Total 12.50"]

CASES = {
    "acme": ACME,
    "deli": ["TAX INVOICE", "AB", "SHOP 24", "Corner Deli"],
    "taxi": ["CITY TAXI"],
    "time": ["9:05 PM"],
    "invoice": ["Invoice Number: 778"],
    "noodle": ["NOODLE HOUSE"],
    "fallback_no": ["a77 receipt"],
    "money1": ["Subtotal 10.00", "Tax 0.50", "GST 0.60", "Total 10.60", "Total 11.00"],
    "money2": ["Subtotal 10.00", "Subtotal 9.00", "Total 9.54"],
    "money3": ["Sub Total 10.00", "Total 10.60"],
    "money4": ["Total incl GST 10.60", "Cash 20.00"],
    "money5": ["Tea 9.00 18.00"],
    "money6": ["Total 0.00", "Cash 5.00"],
    "money7": ["Total -5.00"],
    "money8": ["Total 9,999.99"],
    "money9": ["Total 12,345.67"],
    "empty": [],
    "blank": ["", "   "],
}


def test_correction_of_dirty_entities(spark):
    rows = [("r1", "detector", "  ACME   STORE ", "INV 1", "01/02/2024", " 10:30 ", "RM 12.5", None, "RM0.60", "1  Road")]
    cols = "image_path string, backend string, vendor_name string, receipt_number string, date string, time string, total string, subtotal string, tax string, address string"
    df = spark.createDataFrame(rows, cols)
    out = correct_entities(df.withColumn("correction_notes", df["vendor_name"].isNull())).collect()[0]
    assert out["vendor_name"] == "ACME STORE" and out["date"] == "2024-02-01" and out["total"] == "12.50"
    assert out["tax"] == "0.60" and out["time"] == "10:30" and out["address"] == "1 Road" and out["subtotal"] is None
    audit = correction_audit(df).orderBy("seq").collect()
    assert [a["field_name"] for a in audit] == ["vendor_name", "date", "time", "total", "tax", "address"]
    assert [a["seq"] for a in audit] == list(range(6))
    assert audit[0]["reason"] == "Whitespace cleanup" and audit[1]["reason"] == "Date normalization"
    assert audit[2]["reason"] == "Time cleanup" and audit[3]["reason"] == "Currency normalization"
