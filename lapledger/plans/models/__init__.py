"""Fitting, scoring and evaluating prediction models."""
