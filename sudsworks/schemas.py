"""Declared schemas of the raw inputs and the clean tables.

Raw exports keep their text as text; the clean tables carry the types the
metrics need. Reading with a declared schema means a renamed or retyped
export column fails at the scan instead of producing silent NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


POS_RECEIPTS = StructType(
    _strings(
        "receipt_number", "date_text", "receipt_type", "gross_sales", "discounts", "net_sales",
        "taxes", "total_collected", "payment_type", "description", "dining_option", "pos_name",
        "store_name", "cashier_name", "customer_name", "customer_contacts", "comment", "status",
    )
    + [
        StructField("store_id", LongType()),
        StructField("export_file", StringType()),
        StructField("exported_at", TimestampNTZType()),
    ]
)

# The customer export's 16 columns in the order the POS writes them.
CUSTOMER_EXPORT_COLUMNS = (
    "customer_id", "customer_name", "email", "phone", "address", "city", "province",
    "postal_code", "country", "customer_code", "points_balance", "note", "first_visit",
    "last_visit", "total_visits", "total_spent",
)

CUSTOMER_EXPORTS = StructType(
    [StructField("customer_id", LongType())]
    + _strings(*CUSTOMER_EXPORT_COLUMNS[1:])
    + [StructField("export_file", StringType())]
)

EXPENSE_SHEETS = StructType(
    [
        StructField("store_id", LongType()),
        StructField("sheet", StringType()),
        StructField("line_no", IntegerType()),
    ]
    + _strings("date_text", "item", "note", "category", "subcategory", "quantity", "unit", "total_cost")
)

ORDER_REQUESTS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("store_id", LongType()),
        StructField("customer_name", StringType()),
        StructField("services", ArrayType(StringType())),
        StructField("extras", ArrayType(StringType())),
        StructField("use_titan", BooleanType()),
        StructField("n_detergent", IntegerType()),
        StructField("n_fabcon", IntegerType()),
        StructField("n_bleach", IntegerType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

CATALOG_ITEMS = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("category", StringType()),
        StructField("cost", MONEY),
        StructField("created_at", TimestampNTZType()),
        StructField("updated_at", TimestampNTZType()),
        StructField("deleted_at", TimestampNTZType()),
    ]
)

HOLIDAY_CALENDAR = StructType(
    [
        StructField("holiday_date", DateType()),
        StructField("name", StringType()),
        StructField("kind", StringType()),
        StructField("year", IntegerType()),
    ]
)

MACHINE_CYCLES = StructType(
    [
        StructField("cycle_id", LongType()),
        StructField("store_id", LongType()),
        *_strings("machine_code", "receipt_number"),
        StructField("started_at", TimestampNTZType()),
        StructField("ended_at", TimestampNTZType()),
    ]
)

SIGNUP_CARDS = StructType(
    [
        StructField("card_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("signed_on", DateType()),
        *_strings("source"),
        StructField("referrer_id", LongType()),
    ]
)

RAW_TABLES: dict[str, StructType] = {
    "pos_receipts": POS_RECEIPTS,
    "customer_exports": CUSTOMER_EXPORTS,
    "expense_sheets": EXPENSE_SHEETS,
    "order_requests": ORDER_REQUESTS,
    "catalog_items": CATALOG_ITEMS,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "machine_cycles": MACHINE_CYCLES,
    "signup_cards": SIGNUP_CARDS,
}

RECEIPTS = StructType(
    [
        StructField("timestamp", TimestampNTZType()),
        StructField("receipt_id", StringType()),
        StructField("receipt_type", StringType()),
        StructField("gross_sales", MONEY),
        StructField("discounts", MONEY),
        StructField("total_collected", MONEY),
        StructField("payment_type", StringType()),
        StructField("description", StringType()),
        StructField("cashier_name", StringType()),
        StructField("customer_name", StringType()),
        StructField("status", StringType()),
        StructField("store_id", LongType()),
    ]
    + [StructField(n, IntegerType()) for n in ("n_wash", "n_dry", "n_fold", "n_detergent", "n_fabcon", "n_bleach")]
    + [StructField(n, BooleanType()) for n in ("is_titan", "is_full_load", "has_extra")]
)

CUSTOMERS = StructType(_strings("customer_id", "customer_name", "email", "phone", "address"))

EXPENSES = StructType(
    [
        StructField("date", DateType()),
        StructField("item_name", StringType()),
        StructField("note", StringType()),
        StructField("category", StringType()),
        StructField("subcategory", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit", StringType()),
        StructField("total_cost", MONEY),
    ]
)
