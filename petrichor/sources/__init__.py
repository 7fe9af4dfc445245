"""Readers and writers for input tables, raw API responses, CSV files and stored tables."""
