"""Structured Streaming jobs over the goal and result feeds."""
