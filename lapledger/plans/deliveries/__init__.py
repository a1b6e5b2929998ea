"""Ingest, tag, merge and export season files."""
