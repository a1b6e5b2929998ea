"""Hourly weather observations and per-race rain and sun flags."""
