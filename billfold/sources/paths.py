"""Path helpers for `<split>/<folder>/<stem>.<ext>` file listings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions (lower case, without the dot) each folder accepts.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "tif", "tiff")
LABEL_EXTENSIONS = ("json", "txt")
BOX_EXTENSIONS = ("txt",)


class Folders(NamedTuple):
    """Folders of a split, by kind of file; None stands for the whole split."""

    images: str | None = "img"
    labels: str | None = "entities"
    boxes: str | None = "box"


FOLDERS = Folders()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path) -> Column:
    return F.regexp_extract(_col(path), r"[^/]*$", 0)


def stem(path) -> Column:
    """File name without its last extension, case kept."""
    return F.regexp_extract(file_name(path), r"^(.+?)(\.[^.]*)?$", 1)


def extension(path) -> Column:
    """Lower-cased last extension without the dot; '' when there is none."""
    return F.lower(F.regexp_extract(file_name(path), r"^.+\.([^.]*)$", 1))


def in_folder(path, split: str, folder: str | None) -> Column:
    """True for paths under `<split>/<folder>/`, or in the split if there is no folder, subfolders included."""
    return _col(path).startswith(f"{split}/{folder}/" if folder else f"{split}/")


def split_of(path) -> Column:
    return F.regexp_extract(_col(path), r"^([^/]*)/", 1)


def decode_text(content) -> Column:
    """UTF-8 text of raw bytes with every invalid byte sequence removed."""
    # U+FFFD marks what was invalid.  Where it stood all along, an escape takes its place meanwhile.
    def swapped(text: Column, *pairs: tuple[str, str]) -> Column:
        for old, new in pairs:
            text = F.replace(text, F.lit(old), F.lit(new))
        return text

    kept = swapped(_col(content).cast("string"), ("\x01", "\x01a"), ("\ufffd", "\x01b"))
    repaired = swapped(F.make_valid_utf8(kept), ("\ufffd", ""), ("\x01b", "\ufffd"), ("\x01a", "\x01"))
    return F.coalesce(repaired, F.lit(""))
