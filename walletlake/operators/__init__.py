"""Reusable relational building blocks for the pipelines."""
