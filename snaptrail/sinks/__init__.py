"""Catalog tables of a tracked dimension and the writes of a load."""
