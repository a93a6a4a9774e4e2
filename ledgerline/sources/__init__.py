"""Readers: warehouse and feed tables, JSON-array event files, snapshot pages, streams."""
