"""Saving and reloading receipt results and evaluation tables.

Results and entities are JSON Lines partitioned by OCR backend (null fields
written explicitly); details, summaries and errors are CSV partitioned by
mode; the five combined reports are single CSV files, since each holds at
most modes x fields rows.  Every write of a table goes to a new folder
``version-<n>`` inside the table's own, and readers take the last one written to
the end.  So a rerun replaces what readers see, and nothing is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billfold.schemas import DETAIL_SCHEMA, ERROR_SCHEMA, FIELDS, OVERALL_SCHEMA, SUMMARY_SCHEMA
from billfold.sources.paths import stem
from billfold.storage import numbered

REPORT_FILES = (
    "field_summary",
    "overall_summary",
    "exact_match_pivot",
    "fuzzy_score_pivot",
    "extracted_count_pivot",
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def _next_version(spark: SparkSession, path: str) -> str:
    return f"{path}/version-{max(numbered(spark, path, 'version-', finished=False), default=0) + 1}"


def _last_version(spark: SparkSession, path: str) -> str | None:
    found = numbered(spark, path, "version-")
    return f"{path}/version-{max(found)}" if found else None


def _csv_reader(spark: SparkSession, schema: T.StructType):
    return spark.read.schema(schema).option("header", "true").option("multiLine", "true").option("escape", '"')


def _csv_writer(df: DataFrame):
    keep_blanks = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return df.write.option("header", "true").option("escape", '"').options(**keep_blanks)


def write_results(results: DataFrame, out_dir: str) -> DataFrame:
    """Save full results as JSON under `raw_ocr/`, one folder per backend.

    Returns the records read back.
    """
    path = _next_version(results.sparkSession, f"{out_dir}/raw_ocr")
    with_stem = results.withColumn("stem", stem("image_path"))
    with_stem.write.partitionBy("ocr_backend").option("ignoreNullFields", "false").json(path)
    schema = T.StructType([f for f in with_stem.schema.fields if f.name != "ocr_backend"])
    return results.sparkSession.read.schema(schema).json(path)


def write_entities(results: DataFrame, out_dir: str) -> DataFrame:
    """Save the corrected entities, flattened, under `corrected_entities/`."""
    path = _next_version(results.sparkSession, f"{out_dir}/corrected_entities")
    flat = results.select("image_path", "ocr_backend", *[F.col("corrected_entities")[f].alias(f) for f in FIELDS])
    flat.write.partitionBy("ocr_backend").option("ignoreNullFields", "false").json(path)
    schema = T.StructType([f for f in flat.schema.fields if f.name != "ocr_backend"])
    return results.sparkSession.read.schema(schema).json(path).select(
        "image_path", "ocr_backend", *FIELDS
    )


def write_mode_tables(details: DataFrame, summary: DataFrame, out_dir: str) -> DataFrame:
    """Details and field summary as CSV per mode; returns rows written per mode."""
    spark = details.sparkSession
    _csv_writer(details).partitionBy("mode").csv(_next_version(spark, f"{out_dir}/details"))
    _csv_writer(summary).partitionBy("mode").csv(_next_version(spark, f"{out_dir}/summary"))
    d = read_details(spark, out_dir).groupBy("mode").agg(F.count(F.lit(1)).cast("bigint").alias("detail_rows"))
    s = read_summary(spark, out_dir).groupBy("mode").agg(F.count(F.lit(1)).cast("bigint").alias("summary_rows"))
    return d.join(s, "mode", "full").select(
        "mode",
        F.coalesce("detail_rows", F.lit(0)).cast("bigint").alias("detail_rows"),
        F.coalesce("summary_rows", F.lit(0)).cast("bigint").alias("summary_rows"),
    )


def write_errors(errors: DataFrame, out_dir: str) -> DataFrame:
    """An error CSV per mode that had failures; returns the rows read back."""
    _csv_writer(errors.select("mode", "image_path", "error")).partitionBy("mode").csv(
        _next_version(errors.sparkSession, f"{out_dir}/errors")
    )
    return read_errors(errors.sparkSession, out_dir)


def write_reports(reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """The five combined reports as one CSV file each.

    ``reports`` maps the names in REPORT_FILES to their tables.  Nothing is
    written when the field summary is empty.  Returns (report, rows).
    """
    spark = reports["field_summary"].sparkSession
    if not reports["field_summary"].limit(1).collect():
        return spark.createDataFrame([], "report string, rows bigint")
    counts = []
    for name in REPORT_FILES:
        path = _next_version(spark, f"{out_dir}/reports/{name}")
        df = reports[name]
        _csv_writer(df.coalesce(1)).csv(path)
        back = _csv_reader(spark, df.schema).csv(path)
        counts.append(back.select(F.lit(name).alias("report"), F.count(F.lit(1)).cast("bigint").alias("rows")).groupBy(
            "report").agg(F.sum("rows").cast("bigint").alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A mode-partitioned CSV table, or an empty one with ``schema``."""
    path = _last_version(spark, path)
    if path is None:
        return spark.createDataFrame([], schema)
    body = T.StructType([f for f in schema.fields if f.name != "mode"] + [T.StructField("mode", T.StringType())])
    return _csv_reader(spark, body).csv(path).select(*[f.name for f in schema.fields])


def read_details(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_partitioned(spark, f"{out_dir}/details", DETAIL_SCHEMA)


def read_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_partitioned(spark, f"{out_dir}/summary", SUMMARY_SCHEMA)


def read_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_partitioned(spark, f"{out_dir}/errors", ERROR_SCHEMA)


def read_report(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    path = _last_version(spark, f"{out_dir}/reports/{name}")
    if path is None:
        return spark.createDataFrame([], schema)
    return _csv_reader(spark, schema).csv(path)


def read_metrics(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Reload details, combined field summary, overall summary and errors.

    Each table is empty with its columns when its files are absent.
    """
    return {
        "details": read_details(spark, out_dir),
        "field_summary": read_report(spark, out_dir, "field_summary", SUMMARY_SCHEMA),
        "overall_summary": read_report(spark, out_dir, "overall_summary", OVERALL_SCHEMA),
        "errors": read_errors(spark, out_dir),
    }
