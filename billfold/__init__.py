"""billfold: receipt OCR extraction and evaluation as Spark DataFrame jobs.

The package turns logged OCR output, annotation box files and ground-truth
label files into structured receipt fields, normalizes them with an audit
trail, merges optional language-model replies and scores pipeline
configurations against labels.  Every operator is a plain
``DataFrame -> DataFrame`` function so Catalyst can plan whole jobs.
"""

from billfold.schemas import FIELDS

__all__ = ["FIELDS"]
