"""Readers for the raw tables, landed files and hand-kept sheets."""
