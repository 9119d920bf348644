"""Shared cluster storage: published output, scratch space and versioned tables."""
