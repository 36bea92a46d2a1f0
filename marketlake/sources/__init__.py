"""Readers for raw extracts, stored tables, CSV exports, databases and the records feed."""
