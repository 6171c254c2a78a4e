"""Each operator applied to its whole table: functions of (spark, tables_dir).

The operators return texts, spans and scores; these queries reduce them to
rows that are easy to compare, such as digests of the kept text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm import languages
from billfold.llm.contamination import find_benchmark_overlaps
from billfold.llm.conversations import digest_conversations, repair_conversations
from billfold.llm.credentials import STRONG, find_credentials
from billfold.llm.licenses import scan_licenses
from billfold.llm.near_copies import group_near_copies
from billfold.llm.near_vectors import link_near_vectors
from billfold.llm.packing import pack_documents
from billfold.llm.repeated_bytes import remove_repeated_bytes
from billfold.llm.repeated_passages import remove_repeated_passages
from billfold.llm.repeated_runs import collapse_runs
from billfold.llm.toxicity import THRESHOLD, fit_on_sample, score_toxicity
from billfold.llm.url_filter import judge_pages

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document loses to earlier passages, and a digest of those it keeps."""
    kept = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes that each document loses to earlier documents, and a digest of those it keeps."""
    kept = remove_repeated_bytes(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(_table(spark, tables_dir, "documents")).drop("others")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the address lists allow or block."""
    return judge_pages(_table(spark, tables_dir, "pages")).drop("others")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from fitting."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(documents.select("doc_id", "text"), fit_on_sample(documents, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"),
    )


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return link_near_vectors(_table(spark, tables_dir, "embeddings"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which one of each is kept."""
    return group_near_copies(_table(spark, tables_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return find_benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    documents = _table(spark, tables_dir, "documents")
    texts = documents.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    return languages.identify_languages(texts, languages.fit_on_sample(texts))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, from its text, its markup, and its host with the address suffix."""
    html = F.col("html")
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    texts = _table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("doc_id"),
        text.alias("text"),
        F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([\w-]+)""", 1).alias("declared"),
        F.lower(F.regexp_extract("url", r"://([^/?#:]*)", 1)).alias("host"),
    )
    found = languages.identify_languages(texts, languages.fit_on_sample(texts))
    return found.withColumnRenamed("doc_id", "page_id")


def leaked_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of those that count alone, and all spans."""
    found = find_credentials(_table(spark, tables_dir, "documents"))
    alone = F.filter("spans", lambda s: s["kind"].isin(list(STRONG)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, STRONG), F.sha2(listed(alone), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def longest_runs(documents: DataFrame) -> DataFrame:
    """Per document, how many runs it has, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(documents)
    ranked = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -F.col("best.col2"), F.col("best.length"), -F.col("best.col3")
    return found.withColumn("best", F.array_max(ranked)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * best.length div -best.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def repaired_conversations(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, audit and a digest of the repaired text for each of ``conversations`` (column conv_id)."""
    turns = messages.groupBy(F.col("conv_id").alias("same_id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    digests = digest_conversations(repair_conversations(messages)).withColumnRenamed("conv_id", "digest_id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        conversations.join(turns, conversations["conv_id"].eqNullSafe(turns["same_id"]), "left")
        .join(digests, conversations["conv_id"].eqNullSafe(digests["digest_id"]), "left")
        .select(
            "conv_id",
            *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
        )
    )
