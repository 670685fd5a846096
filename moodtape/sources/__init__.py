"""Readers and writers for landed feeds, raw API responses, bar files, the table store and SQL databases."""
