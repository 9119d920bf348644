"""Tax authority filings and third-party documents, other than the three monthly reports."""
