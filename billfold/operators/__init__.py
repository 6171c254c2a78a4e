"""Receipt operators: extraction, correction, model merges, scoring, review."""
