"""The three reports (summary, detail and payables) and the monthly close that delivers them."""
