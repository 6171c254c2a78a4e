"""End-to-end plans: receipt processing, evaluation runs and the jobs."""
