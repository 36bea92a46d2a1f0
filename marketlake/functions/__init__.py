"""Column expressions shared by models, checks and reports."""
