"""Annotation box files: one `x1,y1,...,x4,y4,text` line per OCR line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions.columns import split_lines, strip_ws
from billfold.schemas import LINE
from billfold.sources.files import box_listing
from billfold.sources.paths import decode_text, stem

# A coordinate as Python's float() reads it: decimal, exponent, inf or nan.
NUMBER = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)$"


def box_lines_array(text: Column, keep_blank: bool = False) -> Column:
    """Parse box-file text into an ordered array of OCR line structs.

    Every comma splits; each part is trimmed.  Lines with fewer than nine
    parts or a non-numeric coordinate are skipped.  Parts nine onward are
    rejoined with a bare comma.  Confidence is 1.0.
    """
    def is_box(parts: Column) -> Column:
        return (F.size(parts) >= 9) & F.forall(F.slice(parts, 1, 8), lambda p: p.rlike(NUMBER))

    def parse(parts: Column) -> Column:
        text_part = strip_ws(F.array_join(F.slice(parts, F.lit(9), F.size(parts)), ","))
        xy = [parts.getItem(i).try_cast("double") for i in range(8)]
        bbox = F.array(*[F.array(xy[2 * i], xy[2 * i + 1]) for i in range(4)])
        return F.struct(text_part.alias("text"), F.lit(1.0).alias("confidence"), bbox.alias("bbox"))

    # Each step reads the one before as a variable, so a line is split and trimmed once.
    parts = F.transform(split_lines(text), lambda line: F.transform(F.split(line, ",", -1), strip_ws))
    parsed = F.transform(F.filter(parts, is_box), parse)
    return F.filter(parsed, lambda r: F.lit(keep_blank) | (r["text"] != "")).cast(f"array<{LINE.simpleString()}>")


def read_box_receipts(box_files: DataFrame, split: str = "test", keep_blank: bool = False) -> DataFrame:
    """One row per box file of a split with its parsed lines as an array."""
    return box_listing(box_files, split).select(
        "box_path",
        stem("box_path").alias("stem"),
        box_lines_array(decode_text("content"), keep_blank).alias("lines"),
    )


def ingest_box_files(box_files: DataFrame, split: str = "test", keep_blank: bool = False) -> DataFrame:
    """Box files of a split as OCR lines: one row per kept line, in file order."""
    return read_box_receipts(box_files, split, keep_blank).select(
        "box_path", "stem", F.posexplode_outer("lines").alias("line_no", "line")
    ).where(F.col("line").isNotNull()).select(
        "box_path",
        "stem",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("line.text").alias("text"),
        F.col("line.confidence").alias("confidence"),
        F.col("line.bbox").alias("bbox"),
    )
