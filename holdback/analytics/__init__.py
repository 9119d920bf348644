"""Ledger analytics for planning and review: rollups, trends, approximate aggregates and models."""
