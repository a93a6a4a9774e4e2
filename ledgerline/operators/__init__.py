"""Parsing, validation, change-data-capture and data-quality operators."""
