"""Readers for the raw feeds, and storage for job output tables."""
