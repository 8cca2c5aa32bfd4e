"""Readers for delivered extracts, the delivery log and raw CSV lines."""
