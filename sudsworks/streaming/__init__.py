"""Streaming jobs: receipts and the tables kept current from them, final sales per quarter of an hour, and machines that need staff."""

from sudsworks.streaming.machines import OverdueMachines
from sudsworks.streaming.receipts import ReceiptIngest, receipt_stream, store_daily_revenue

__all__ = ["OverdueMachines", "ReceiptIngest", "receipt_stream", "store_daily_revenue"]
