"""Audits that reconcile the warehouse with the lake and validate the control tables."""
