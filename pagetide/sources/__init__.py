"""Readers: landed API responses, their records, stored tables, live REST."""
