"""Readers for the raw inputs, each with a declared schema."""

from sudsworks.sources.tables import (
    read_catalog_items,
    read_customer_exports,
    read_expense_sheets,
    read_holiday_calendar,
    read_machine_cycles,
    read_order_requests,
    read_pos_receipts,
    read_raw,
    read_signup_cards,
)
from sudsworks.sources.csv_exports import (
    read_customer_csv_folder,
    read_expense_csv_folder,
    read_holiday_csv,
    read_receipt_csv_folder,
)

__all__ = [
    "read_catalog_items",
    "read_customer_csv_folder",
    "read_customer_exports",
    "read_expense_csv_folder",
    "read_expense_sheets",
    "read_holiday_calendar",
    "read_holiday_csv",
    "read_machine_cycles",
    "read_order_requests",
    "read_pos_receipts",
    "read_raw",
    "read_receipt_csv_folder",
    "read_signup_cards",
]
