"""Readers and writers for input tables, CSV feeds, the table store, JSON and databases."""
