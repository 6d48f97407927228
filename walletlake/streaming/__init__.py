"""Incremental forms of the batch jobs, on Structured Streaming.

Each stream reads newly landed files from a landing folder, keeps its
progress in a checkpoint folder and writes with idempotent per-partition
overwrites, so a replayed micro-batch changes nothing.
"""
