"""Data sources: Parquet tables, a SQL database and spreadsheet files."""
