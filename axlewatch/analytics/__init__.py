"""Batch fleet reports: overheating, trips, usage, sensors and locations."""
