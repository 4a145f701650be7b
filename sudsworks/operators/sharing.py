"""Receipts that can leave the company: no names, no free text, yet a customer's receipts still belong together."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sudsworks.functions import normalise_name
from sudsworks.operators.graph import spread_join

SHARED = ("receipt_id", "timestamp", "store_id", "receipt_type", "gross_sales", "discounts", "total_collected", "payment_type",
          "n_wash", "n_dry", "n_fold", "n_detergent", "n_fabcon", "n_bleach", "is_titan", "is_full_load", "has_extra")


def keyed_digest(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of ``text`` under ``secret``, in hex. Who lacks the secret cannot test guesses of the text."""
    key = secret.encode()
    key = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def shareable_receipts(receipts: DataFrame, names: DataFrame, secret: str) -> DataFrame:
    """Clean ``receipts`` without names and texts; ``customer_key`` stands for the name, whatever its case, spacing and accent form.

    ``names`` holds the column ``customer_name`` with every name on the receipts, repeats allowed. Each is worked out
    once, and receipts of one busy customer are dealt to several tasks. A missing name has no key; an empty one has.
    """
    distinct = names.filter(F.col("customer_name").isNotNull()).distinct()
    keys = distinct.select("customer_name", keyed_digest(normalise_name(F.col("customer_name")), secret).alias("customer_key"))
    return spread_join(receipts, keys, "customer_name", "receipt_id", "left").select(*SHARED, "customer_key")
