"""Reference SQL for DuckDB that states what some jobs return.

Each statement lives in a ``.sql`` file beside the job's code and reads the
input tables as views under their own names.
"""

from __future__ import annotations

from importlib import resources

# Job name -> SQL file, relative to the package.
ORACLE_FILES = {
    "ingest_images": "sources/ingest_images.sql",
    "scan_split": "sources/scan_split.sql",
    "latest_ocr_responses": "sources/latest_ocr_responses.sql",
    "latest_model_replies": "sources/latest_model_replies.sql",
    "stream_ocr_health": "streaming/stream_ocr_health.sql",
    "flatten_detections": "sources/flatten_detections.sql",
    "collect_ocr_lines": "sources/collect_ocr_lines.sql",
    "first_records": "operators/first_records.sql",
    "expand_modes": "operators/expand_modes.sql",
    "dataset_coverage": "plans/dataset_coverage.sql",
    "ocr_error_report": "plans/ocr_error_report.sql",
    "salvage_json": "sources/salvage_json.sql",
    "reply_validity_report": "operators/reply_validity_report.sql",
}


def oracle_queries() -> dict[str, str]:
    root = resources.files("billfold")
    return {name: (root / rel).read_text() for name, rel in ORACLE_FILES.items()}
