"""Operational reports on job progress, deliveries and failures."""
