"""Readers: file listings, annotation boxes, labels, OCR and model logs."""
