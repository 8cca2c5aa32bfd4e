"""Loads: first, incremental and successive loads with their safety checks."""
