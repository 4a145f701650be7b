"""End-to-end jobs. Each takes ``(spark, data_dir)`` plus keyword parameters.

``data_dir`` is the folder holding the raw tables as ``<name>.parquet``.
"""
