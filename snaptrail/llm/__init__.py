"""Operators for preparing training text: filtering, scoring, deduplication and packing."""
