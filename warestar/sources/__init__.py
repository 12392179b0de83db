"""Readers for the staged input tables and the raw CSV export lines."""
