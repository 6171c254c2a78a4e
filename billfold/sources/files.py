"""File listings: images, label and box files of a dataset split.

A listing is a DataFrame with one row per file: a path relative to the
dataset root (`<split>/<folder>/<name>`), `modified_at`, and `content`
bytes.  :mod:`billfold.sources.folders` builds them from a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.sources.paths import (
    BOX_EXTENSIONS,
    FOLDERS,
    IMAGE_EXTENSIONS,
    LABEL_EXTENSIONS,
    decode_text,
    extension,
    in_folder,
    stem,
)


class SplitNotFound(ValueError):
    """Raised when a split has no files at all."""


def read_text_files(label_files: DataFrame, box_files: DataFrame) -> DataFrame:
    """One row per label and box file: ``path`` and its decoded ``text``.

    Invalid UTF-8 sequences are removed; nothing else changes.
    """
    labels = label_files.select(F.col("label_path").alias("path"), decode_text("content").alias("text"))
    boxes = box_files.select(F.col("box_path").alias("path"), decode_text("content").alias("text"))
    return labels.unionByName(boxes)


def _has_rows(df: DataFrame) -> bool:
    return len(df.limit(1).collect()) > 0


def ingest_images(image_files: DataFrame, split: str = "test", check_split: bool = True) -> DataFrame:
    """Receipt images of one split with stem, format and readability.

    Keeps paths under `<split>/img/` whose last extension is an image type;
    `jpg` is reported as `jpeg`.  ``readable`` is false for empty content.
    With ``check_split``, a split without any image raises SplitNotFound.
    """
    ext = extension("image_path")
    images = image_files.where(
        in_folder("image_path", split, "img") & ext.isin(*IMAGE_EXTENSIONS)
    ).select(
        F.col("image_path").alias("receipt_id"),
        F.col("image_path"),
        F.lit(split).alias("split"),
        stem("image_path").alias("stem"),
        F.when(ext == "jpg", F.lit("jpeg")).otherwise(ext).alias("format"),
        F.col("length").cast("bigint").alias("length"),
        (F.coalesce("length", F.lit(0)) > 0).alias("readable"),
    )
    if check_split and not _has_rows(image_files.where(F.col("image_path").startswith(f"{split}/"))):
        raise SplitNotFound(f"split not found: {split}")
    return images


def image_contents(image_files: DataFrame) -> DataFrame:
    """Path, format and bytes of the receipt images of all splits, in one scan."""
    ext = extension("image_path")
    images = image_files.where(F.col("image_path").rlike("^[^/]+/img/") & ext.isin(*IMAGE_EXTENSIONS))
    return images.select("image_path", F.when(ext == "jpg", F.lit("jpeg")).otherwise(ext).alias("format"), "content")


def image_paths(image_files: DataFrame, split: str = "test", folder: str | None = FOLDERS.images) -> DataFrame:
    """Just the keys of :func:`ingest_images`, without touching content."""
    ext = extension("image_path")
    return image_files.where(
        in_folder("image_path", split, folder) & ext.isin(*IMAGE_EXTENSIONS)
    ).select(
        F.col("image_path").alias("receipt_id"),
        "image_path",
        F.lit(split).alias("split"),
        stem("image_path").alias("stem"),
    )


def label_listing(label_files: DataFrame, split: str, folder: str | None = FOLDERS.labels) -> DataFrame:
    ext = extension("label_path")
    return label_files.where(in_folder("label_path", split, folder) & ext.isin(*LABEL_EXTENSIONS))


def box_listing(box_files: DataFrame, split: str, folder: str | None = FOLDERS.boxes) -> DataFrame:
    ext = extension("box_path")
    return box_files.where(in_folder("box_path", split, folder) & ext.isin(*BOX_EXTENSIONS))


def scan_split(
    image_files: DataFrame, label_files: DataFrame, box_files: DataFrame, split: str = "test"
) -> DataFrame:
    """All image, label and box files of a split, by kind.

    Raises SplitNotFound when none of the three listings has a file in the
    split.
    """
    def kind(df: DataFrame, name: str, path_col: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("kind"),
            F.col(path_col).alias("path"),
            F.lit(split).alias("split"),
            stem(path_col).alias("stem"),
        )

    images = image_files.where(
        in_folder("image_path", split, "img") & extension("image_path").isin(*IMAGE_EXTENSIONS)
    )
    files = (
        kind(images, "image", "image_path")
        .unionByName(kind(label_listing(label_files, split), "label", "label_path"))
        .unionByName(kind(box_listing(box_files, split), "box", "box_path"))
    )
    prefix = f"{split}/"
    any_file = (
        image_files.select(F.col("image_path").alias("p"))
        .unionByName(label_files.select(F.col("label_path").alias("p")))
        .unionByName(box_files.select(F.col("box_path").alias("p")))
        .where(F.col("p").startswith(prefix))
    )
    if not _has_rows(any_file):
        raise SplitNotFound(f"split not found: {split}")
    return files
