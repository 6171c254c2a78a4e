"""From a table of raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on what the one before
kept.  All but the last return the columns of the documents table.  ``run``
writes each result as Parquet under the session's shared folder, so a lost
executor repeats tasks of one stage only.

Nulls in any column, empty texts and repeated rows pass through every stage; a
null id is never taken for a duplicate or a leak.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm.contamination import find_benchmark_overlaps
from billfold.llm.languages import fit_on_sample, identify_languages
from billfold.llm.near_copies import group_near_copies
from billfold.llm.packing import pack_documents
from billfold.llm.queries import tokenizer_file
from billfold.llm.repeated_passages import remove_repeated_passages
from billfold.llm.rows import restored
from billfold.storage import new_run_dir, write_parquet


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text fits no language of the corpus."""
    texts = docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    return _without(docs, identify_languages(texts, fit_on_sample(texts)).where("not accepted"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, group_near_copies(docs).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already has."""
    kept = restored(remove_repeated_passages(docs), docs.columns, "doc_id", "text")
    return kept.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, find_benchmark_overlaps(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack what is left; one row per piece."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
