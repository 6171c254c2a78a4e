"""Carrying a table's other columns through an operator without name clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHERS = "others"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def carried(docs: DataFrame, *own: str) -> DataFrame:
    """The columns ``own`` and one struct ``others`` that holds all the rest.

    An operator then only ever sees its own names, whatever else the table has.
    """
    rest: list[Column] = [docs[quoted(c)] for c in docs.columns if c not in own]
    others = F.struct(*rest) if rest else F.struct(F.lit(None).cast("int").alias("none"))
    return docs.select(*own, others.alias(OTHERS))


def restored(result: DataFrame, columns: list[str], *own: str) -> DataFrame:
    """Back to the table's own columns, in their order, after ``carried``."""
    return result.select(
        *(result[c] if c in own else result[OTHERS].getField(c).alias(c) for c in columns)
    )
