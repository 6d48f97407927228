"""Business pipelines built from the operators.

Each module holds DataFrame-level functions (frames in, frame out) and, for
each published table, a job function ``name(spark, source_dir)`` that reads
the raw tables of a landing folder and returns the result.
"""
