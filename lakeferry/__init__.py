"""Replicate published lake tables to a warehouse, driven by control tables, with per-file status tracking."""

__version__ = "0.1.0"
