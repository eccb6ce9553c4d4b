"""Readers and writers for tables, text, CSV, JSON, catalog entries and streams."""
