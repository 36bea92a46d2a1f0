"""Relational operators: silver and gold models, current versions, checks and reports."""
