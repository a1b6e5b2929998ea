"""Entity resolution for driver and team names in source sheets."""
