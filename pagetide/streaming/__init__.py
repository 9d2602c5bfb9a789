"""Structured Streaming forms of the loads: landed pages in, merged tables out."""
