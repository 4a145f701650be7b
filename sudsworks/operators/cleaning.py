"""Cleaning, typing and de-duplication of the raw exports.

Receipts: cancelled and status-less lines go first, then one line per receipt
(the one from the latest export file), then typing, item counts and flags. The
order matters: a receipt that is closed in one export and cancelled in a later
one keeps its earlier line.

The de-duplication is one shuffle on the receipt key with a ``row_number``
window; receipt keys are near-unique, so no task holds more than a receipt's
few export lines, whatever the customer skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sudsworks.functions import (
    fail_unless,
    item_count_columns,
    parse_money,
    parse_pos_time,
    title_case,
)
from sudsworks.functions.items import ITEM_LABELS

# Payment methods the POS accepts.
DEFAULT_PAYMENTS = ("Cash", "Gcash", "Card")

RECEIPT_COLUMNS = (
    "timestamp", "receipt_id", "receipt_type", "gross_sales", "discounts", "total_collected",
    "payment_type", "description", "cashier_name", "customer_name", "status", "store_id",
    "n_wash", "n_dry", "n_fold", "n_detergent", "n_fabcon", "n_bleach",
    "is_titan", "is_full_load", "has_extra",
)

CUSTOMER_COLUMNS = ("customer_id", "customer_name", "email", "phone", "address")


def keep_latest(df: DataFrame, key: Sequence[str] | str, order_by: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first row in ``order_by`` order.

    ``order_by`` should end in enough columns to make the pick deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def drop_cancelled(raw: DataFrame) -> DataFrame:
    """Keep lines whose status is present and not ``Cancelled``; refunds stay."""
    return raw.filter(F.col("status").isNotNull() & (F.col("status") != "Cancelled"))


def latest_receipt_lines(raw: DataFrame) -> DataFrame:
    """One raw line per ``receipt_number``: the one from the greatest ``export_file``.

    Lines that share receipt and file are verbatim copies, so any of them will do,
    and no column is read just to choose between them.
    """
    return keep_latest(raw, "receipt_number", [F.col("export_file").desc()])


def count_items(lines: DataFrame, exact_counts: bool = False) -> DataFrame:
    """``lines`` with the item counts and the TITAN flag that their description holds.

    This comes before the de-duplication, so reports that need only counts do
    not shuffle the long text. With ``exact_counts`` the counts sum every whole
    ``<n> x <label>`` instead of the single digit the shop's own reports use.
    """
    desc = F.col("description")
    counts = item_count_columns(desc, exact_counts=exact_counts)
    return lines.select("*", *[c.alias(n) for n, c in counts.items()], desc.contains("TITAN").alias("is_titan"))


def payment_domain(payment: Column, payments: Iterable[str]) -> Column:
    allowed = list(payments)
    return fail_unless(payment.isNull() | payment.isin(allowed), payment, "payment type outside the allowed values")


def type_receipt_lines(lines: DataFrame, payments: Iterable[str] = DEFAULT_PAYMENTS,
                       extra: Sequence[str] = ()) -> DataFrame:
    """Type one line per receipt, with its items counted, into the clean receipt layout.

    Times and money are parsed strictly: an unreadable value, or a payment type
    outside ``payments``, fails the job that computes that column. ``extra`` raw
    columns are passed through after the clean ones.
    """
    n = {k: F.col(k) for k in ITEM_LABELS}
    return lines.select(
        parse_pos_time(F.col("date_text")).alias("timestamp"),
        F.col("receipt_number").alias("receipt_id"),
        "receipt_type",
        parse_money(F.col("gross_sales"), what="gross_sales").alias("gross_sales"),
        parse_money(F.col("discounts"), what="discounts").alias("discounts"),
        parse_money(F.col("total_collected"), what="total_collected").alias("total_collected"),
        payment_domain(F.col("payment_type"), payments).alias("payment_type"),
        "description",
        "cashier_name",
        "customer_name",
        "status",
        "store_id",
        *n,
        "is_titan",
        ((n["n_wash"] > 0) & (n["n_dry"] > 0) & (n["n_fold"] > 0) & (n["n_detergent"] > 0)
         & (n["n_fabcon"] > 0)).alias("is_full_load"),
        ((n["n_bleach"] > 0) | (n["n_detergent"] > 1) | (n["n_fabcon"] > 1)).alias("has_extra"),
        *extra,
    )


def clean_receipts(raw: DataFrame, payments: Iterable[str] = DEFAULT_PAYMENTS,
                   exact_counts: bool = False) -> DataFrame:
    """Raw receipt export lines -> clean receipts, one row per ``receipt_id``."""
    lines = latest_receipt_lines(count_items(drop_cancelled(raw), exact_counts))
    return type_receipt_lines(lines, payments=payments)


def receipt_domain_violations(raw: DataFrame, payments: Iterable[str] = DEFAULT_PAYMENTS,
                              cashiers: Iterable[str] = ()) -> DataFrame:
    """Lines (not cancelled) whose payment type or cashier lies outside the allowed values.

    One row per line and failed check. ``cashiers`` empty means any cashier passes.
    Verbatim repeats of a line within one file report once.
    """
    payments = list(payments)
    cashiers = list(cashiers)
    checks = [
        F.when(F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(payments),
               F.struct(F.lit("payment_type").alias("column_name"), F.col("payment_type").alias("value"))),
    ]
    if cashiers:
        checks.append(
            F.when(F.col("cashier_name").isNotNull() & ~F.col("cashier_name").isin(cashiers),
                   F.struct(F.lit("cashier_name").alias("column_name"), F.col("cashier_name").alias("value")))
        )
    found = drop_cancelled(raw).select(
        "receipt_number", "export_file", F.explode(F.filter(F.array(*checks), lambda c: c.isNotNull())).alias("v")
    )
    return found.select("receipt_number", "export_file", "v.column_name", "v.value").dropDuplicates(
        ["receipt_number", "export_file", "column_name"]
    )


def clean_customers(raw: DataFrame, normalize_names: bool = True, extra: Sequence[str] = ()) -> DataFrame:
    """Customer snapshots -> one row per ``customer_id`` from the latest snapshot file.

    The id becomes text; the name is title-cased (unless ``normalize_names`` is
    off); email, phone (with its leading zero or ``+``) and address are kept.
    """
    latest = keep_latest(
        raw, "customer_id",
        [F.col("export_file").desc(), F.col("customer_name"), F.col("phone"), F.col("email"), F.col("address")],
    )
    name = title_case(F.col("customer_name")) if normalize_names else F.col("customer_name")
    return latest.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        name.alias("customer_name"),
        "email",
        "phone",
        "address",
        *extra,
    )


def customer_history(raw: DataFrame) -> DataFrame:
    """Every version of each customer record, from the snapshot that first showed it to the one that replaced it.

    Snapshots that agree with the one before in name, email, phone and address add no version; those without the
    customer change nothing. The versions that nothing has replaced are the rows of ``clean_customers``.
    """
    details = ["customer_name", "phone", "email", "address"]
    states = keep_latest(raw, ["customer_id", "export_file"], [F.col(c) for c in details]).select(
        F.col("customer_id").cast("string").alias("customer_id"), title_case(F.col("customer_name")).alias("customer_name"),
        "email", "phone", "address", "export_file")
    by_file = Window.partitionBy("customer_id").orderBy("export_file")
    state = F.struct(*details)
    changed = states.withColumn("_before", F.lag(state).over(by_file)).filter(~state.eqNullSafe(F.col("_before")))
    return changed.select(*CUSTOMER_COLUMNS, F.col("export_file").alias("first_file"), F.lead("export_file").over(by_file).alias("replaced_by"))


def customer_violations(customers: DataFrame) -> DataFrame:
    """Customer records that break the model: a missing id or a missing name."""
    missing_id = customers.filter(F.col("customer_id").isNull()).select(
        "customer_id", F.lit("missing id").alias("violation"))
    missing_name = customers.filter(F.col("customer_name").isNull()).select(
        "customer_id", F.lit("missing name").alias("violation"))
    return missing_id.unionByName(missing_name)


# Date forms found in the ledgers, tried in this order by the lenient cleaner.
LENIENT_DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd", "d-MMM-yyyy")


def _lenient_date(text: Column) -> Column:
    # Month abbreviations are matched in any case: "7-apr-2025" and "7-APR-2025" read as April.
    tries = [F.try_to_date(text, f) for f in LENIENT_DATE_FORMATS[:2]]
    mon = F.regexp_extract(text, r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$", 2)
    fixed = F.concat(F.upper(F.left(mon, F.lit(1))), F.lower(F.substr(mon, F.lit(2))))
    rebuilt = F.concat_ws(
        "-", F.regexp_extract(text, r"^(\d{1,2})-", 1), fixed, F.regexp_extract(text, r"-(\d{4})$", 1))
    tries.append(F.when(mon != "", F.try_to_date(rebuilt, LENIENT_DATE_FORMATS[2])))
    return F.coalesce(*tries)


def clean_expenses(raw: DataFrame, keep_null_items: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Lenient typing of ledger lines, as the expenses page does.

    Dates are read by the first form that fits (else NULL); a missing quantity
    means 1; commas leave the cost and a missing cost means 0. Lines without an
    item go unless ``keep_null_items``. Repeated lines stay. ``extra`` raw columns
    are passed through after the typed ones.
    """
    df = raw if keep_null_items else raw.filter(F.col("item").isNotNull())
    return df.select(
        _lenient_date(F.col("date_text")).alias("date"),
        F.col("item").alias("item_name"),
        "note",
        "category",
        "subcategory",
        F.coalesce(F.col("quantity").try_cast("int"), F.lit(1)).alias("quantity"),
        "unit",
        F.coalesce(F.regexp_replace("total_cost", ",", "").try_cast("decimal(18,2)"),
                   F.lit(0).cast("decimal(18,2)")).alias("total_cost"),
        "store_id",
        *extra,
    )


def expense_values() -> dict[str, tuple[Column, Column]]:
    """Strict reading of a ledger line's text columns: for each, the typed value and whether the text is readable.

    Dates must read as M/D/YYYY, quantities as integers and costs as plain numbers
    (no thousands separator), without spaces around them. NULL is readable.
    """
    forms = {
        "date_text": (F.try_to_date("date_text", "M/d/yyyy"), r"^\d{1,2}/\d{1,2}/\d{4}\z"),
        "quantity": (F.col("quantity").try_cast("int"), r"^[+-]?\d+\z"),
        "total_cost": (F.col("total_cost").try_cast("decimal(18,2)"), r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"),
    }
    return {c: (value, F.col(c).isNull() | (value.isNotNull() & F.col(c).rlike(form))) for c, (value, form) in forms.items()}


def expense_violations(raw: DataFrame) -> DataFrame:
    """The ledger values that ``type_expenses`` would fail on, one row per line and column, text unchanged."""
    bad = [F.when(~ok, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c, (_, ok) in expense_values().items()]
    return raw.select("store_id", "sheet", "line_no", F.inline(F.array_compact(F.array(*bad))))


def repair_expenses(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger lines that ``type_expenses`` can read, mended where needed, and the lines beyond repair, unchanged.

    An unreadable value loses its outer spaces; then dates such as 2025-04-07 and 7-Apr-2025 become 4/7/2025,
    and costs lose their commas. A line with a value that still cannot be read is beyond repair.
    """
    good = {c: ok for c, (_, ok) in expense_values().items()}
    date = F.trim("date_text")
    other_form = date.rlike(r"^(\d{4}-\d{2}-\d{2}|\d{1,2}-[A-Za-z]{3}-\d{4})\z")
    mended = {
        "date_text": F.coalesce(F.when(other_form, F.date_format(_lenient_date(date), "M/d/yyyy")), date),
        "quantity": F.trim("quantity"),
        "total_cost": F.replace(F.trim("total_cost"), F.lit(","), F.lit("")),
    }
    line = F.struct(*[raw[c] for c in raw.columns]).alias("_line")
    tried = raw.select("*", line).withColumns({c: F.when(good[c], F.col(c)).otherwise(text) for c, text in mended.items()})
    readable = good["date_text"] & good["quantity"] & good["total_cost"]
    return tried.filter(readable).drop("_line"), tried.filter(~readable).select("_line.*")


def type_expenses(raw: DataFrame) -> DataFrame:
    """Strict typing of ledger lines: any unreadable non-null value fails the job. NULLs stay NULL."""
    (date, date_ok), (qty, qty_ok), (cost, cost_ok) = expense_values().values()
    # the row check sits in a filter as well, so even a job that needs no typed
    # column (a row count, say) fails on a bad line
    checked = raw.filter(fail_unless(date_ok & qty_ok & cost_ok, F.lit(True), "unreadable expense value"))
    return checked.select(
        fail_unless(date_ok, date, "unreadable expense date").alias("date"),
        F.col("item").alias("item_name"),
        "note",
        "category",
        "subcategory",
        fail_unless(qty_ok, qty, "unreadable expense quantity").alias("quantity"),
        "unit",
        fail_unless(cost_ok, cost, "unreadable expense cost").alias("total_cost"),
    )


def read_expense_tabs(raw: DataFrame, caps: dict[str, int | None] | None = None) -> DataFrame:
    """Lines of the chosen ledger tabs, each up to a cap counted in data lines.

    ``caps`` maps tab name to a positive cap or ``None`` for no cap. ``None``
    for the whole map means every tab, uncapped. The header is line 1, so a
    line is kept when ``line_no - 1 <= cap``. The cap table is as small as the
    list of tabs, so it is broadcast.
    """
    cols = ["store_id", "sheet", "line_no", "date_text", "item", "note", "category",
            "subcategory", "quantity", "unit", "total_cost"]
    if caps is None:
        return raw.select(*cols)
    if not caps:
        return raw.select(*cols).limit(0)
    spark = raw.sparkSession
    cap_rows = [(str(k), None if v is None else int(v)) for k, v in caps.items()]
    cap_df = spark.createDataFrame(cap_rows, "sheet string, cap int")
    joined = raw.join(F.broadcast(cap_df), "sheet", "inner")
    return joined.filter(F.col("cap").isNull() | (F.col("line_no") - 1 <= F.col("cap"))).select(*cols)
