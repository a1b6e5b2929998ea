"""Order the race calendar and map it to the tracks in the named source."""
