"""Structured Streaming jobs over the OCR response, model reply and question logs."""
