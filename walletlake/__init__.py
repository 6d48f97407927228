"""walletlake: Spark jobs for a crypto wallet and payment-card business.

Every job is a function from DataFrames to a DataFrame built from Spark's
built-in column expressions, so Catalyst can push filters into the Parquet
scans, prune columns and choose the join strategy at run time.  The
``plans`` modules hold the business pipelines, ``operators`` the reusable
relational building blocks, ``sources`` and ``sinks`` the reads and checked
writes, and ``streaming`` the incremental forms of two batch jobs.
"""

__all__ = ["config", "session"]
