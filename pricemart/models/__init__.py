"""Warehouse models, defined as DataFrame transformations."""
