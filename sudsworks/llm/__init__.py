"""Preparing text corpora for language-model training: filtering, de-duplication, redaction, encoding, packing, sharding.

Every module holds one operator (`DataFrame` in, `DataFrame` out, column names as arguments) and one
job of `(spark, data_dir)` that applies it to the whole `documents` (or `embeddings`) table.
"""
