"""Maintenance jobs for the clean ledger, detail and party register tables."""
