"""Data quality reports for the source tables."""
