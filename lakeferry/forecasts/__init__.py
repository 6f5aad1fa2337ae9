"""Lightweight models trained on the job's logs to predict load times, failure risk and file row counts."""
