"""Lapledger turns messy motor-racing results into clean, validated, model-ready Spark tables."""

__version__ = "0.1.0"
