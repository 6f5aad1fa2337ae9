"""Sinks for target tables, the journal and export files."""
