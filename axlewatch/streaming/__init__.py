"""Streaming monitors that consume the message stream or the clean table and persist their state across runs."""
