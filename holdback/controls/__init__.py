"""Validation checks to run before filing. Each returns the rows that need manual review."""
