"""orderlens: retail order-line analytics as lazy Spark DataFrame jobs.

The package is split by role:

* ``sources``   -- reading and typing the raw tables (order lines, CSV exports,
  SKU catalog, warehouse list).
* ``functions`` -- shared column expressions and distributed statistics
  (order-day parsing, unit price, exact money sums, safe correlation, exact
  quantiles and global ranks that never gather a whole column into one task).
* ``operators`` -- the analyses, each a function from DataFrame to DataFrame.
* ``plans``     -- runnable jobs taking ``(spark, data_dir)`` and multi-report runs.
* ``streaming`` -- Structured Streaming ingestion and incremental aggregates.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
