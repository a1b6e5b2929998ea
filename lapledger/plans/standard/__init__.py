"""Standard result and qualifying tables that combine the named and keyed sources."""
