"""Clean each source independently and apply manual corrections."""
