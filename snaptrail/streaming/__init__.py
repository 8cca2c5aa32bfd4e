"""Structured Streaming jobs: loads driven by arriving files and running change counts."""
