"""Shared domain definitions for clean readings, current vehicles and overheat alerts."""
