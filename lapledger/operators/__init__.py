"""Reusable ``DataFrame -> DataFrame`` transformations that take keys and sort orders as arguments."""
