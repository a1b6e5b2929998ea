"""Training tables and features built without target leakage."""
