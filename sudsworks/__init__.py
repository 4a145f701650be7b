"""sudsworks: point-of-sale analytics for self-service laundry shops, on Spark.

The library turns the raw exports a shop chain produces (receipt lines, customer
snapshots, expense ledgers, order forms, a priced catalog and a holiday calendar)
into clean tables and business metrics: revenue trends, peak hours, cash flow,
expense breakdowns, customer lifetime value, churn and cohort retention.

Layout:

* ``functions``  column expressions shared by many jobs (parsing, title case, ...)
* ``sources``    readers with declared schemas for every raw input
* ``operators``  ``DataFrame -> DataFrame`` building blocks, grouped by subject
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  incremental and streaming versions of the load jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
