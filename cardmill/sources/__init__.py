"""Readers for staged tables, the column map and CSV landing files."""
