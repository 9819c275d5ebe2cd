"""storeline: an online store's business logic as Spark jobs.

Reports, pricing, loyalty tiers, integrity checks, order placement against
limited stock, status changes, order-total upkeep and low-stock alerts,
expressed with DataFrames, Spark SQL and Structured Streaming over whole
tables, with exact decimal arithmetic.

Operators live in ``storeline.operators`` and take and return DataFrames.
``storeline.jobs`` wraps each one as a job of ``(spark, data_dir)`` that
reads the store's Parquet tables.
"""

__version__ = "0.1.0"
