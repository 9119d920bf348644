"""Report sinks: Parquet or CSV datasets, and spreadsheet files."""
