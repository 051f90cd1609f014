"""Incrementally maintain order lines, prices and their derived tables from change feeds."""
