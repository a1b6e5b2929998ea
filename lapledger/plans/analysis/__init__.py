"""Driver, team and circuit statistics."""
