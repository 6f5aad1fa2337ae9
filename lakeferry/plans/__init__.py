"""Plan a run from the control tables. Nothing in this package modifies a table."""
