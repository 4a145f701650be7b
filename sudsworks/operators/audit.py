"""Audits of the raw receipt exports and of customer identity.

These look at every export line, cancelled and superseded ones included, to
show where the exports disagree with themselves or arrive late, and match the
names typed at the till to customer records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sudsworks.functions import month_of, normalise_name, parse_money, parse_pos_time, sum_or_zero

# Export columns that make up one version of a receipt (all but the file and its time).
VERSION_EXCLUDES = ("export_file", "exported_at")


def receipt_conflicts(raw: DataFrame) -> DataFrame:
    """Receipts whose export lines disagree across files.

    Two lines agree when equal in every column but ``export_file`` and
    ``exported_at``, NULL equal to NULL. Receipt keys are near-unique, so the
    grouping spreads evenly however the customers are skewed, and the sets of a
    receipt's few lines are cheaper than distinct counts, which copy every line.
    """
    version_cols = [c for c in raw.columns if c not in VERSION_EXCLUDES and c != "receipt_number"]
    per = raw.groupBy("receipt_number").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.size(F.collect_set(F.struct(*version_cols))).alias("n_versions"),
        F.size(F.collect_set("export_file")).alias("n_files"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    )
    return per.filter(F.col("n_versions") >= 2).select(
        "receipt_number", F.col("n_lines").cast("bigint"), F.col("n_versions").cast("bigint"),
        F.col("n_files").cast("bigint"), "statuses")


def late_receipts(raw: DataFrame, max_lag_days: int = 35) -> DataFrame:
    """Receipts whose first export came more than ``max_lag_days`` whole days after the sale."""
    first = raw.groupBy("receipt_number").agg(
        F.min(F.struct("exported_at", "export_file", "date_text", "store_id")).alias("f"))
    typed = first.select(
        "receipt_number",
        F.col("f.store_id").alias("store_id"),
        parse_pos_time(F.col("f.date_text")).alias("sale_time"),
        F.col("f.exported_at").alias("first_exported_at"),
        F.col("f.export_file").alias("first_file"),
    )
    lag = F.timestamp_diff("DAY", F.col("sale_time"), F.col("first_exported_at")).cast("bigint")
    return typed.select("*", lag.alias("lag_days")).filter(F.col("lag_days") > max_lag_days)


def revenue_restatements(raw: DataFrame, close_days: int = 5) -> DataFrame:
    """Revenue of each store and month as its books closed, what changed it later, and as it stands.

    A receipt counts as its latest export line says; at the closing, as the latest line exported by then said.
    Cancelled lines and lines without a status amount to nothing. ``late`` is what had not been exported at
    the closing, ``cancelled`` what was cancelled since, ``corrected`` every other change.
    """
    counts = F.col("status").isNotNull() & (F.col("status") != "Cancelled")
    lines = raw.select(
        "receipt_number", "export_file", "exported_at", "store_id", "date_text", "status",
        F.coalesce(F.when(counts, parse_money(F.col("gross_sales"), what="gross_sales")), F.lit(0)).alias("amount"))
    newest = Window.partitionBy("receipt_number").orderBy(F.desc("export_file"))
    now = F.first(F.struct("store_id", "date_text", "status", "amount")).over(newest).alias("now")
    each = lines.select("receipt_number", "export_file", "exported_at", "amount", now)
    month = month_of(parse_pos_time(F.col("now.date_text")))
    closing = F.date_add(F.add_months(month, 1), close_days).cast("timestamp_ntz")
    closed = F.max_by(F.when(F.col("exported_at") < closing, F.col("amount")), F.when(F.col("exported_at") < closing, F.col("export_file")))
    receipts = each.groupBy("receipt_number", "now").agg(closed.alias("then")).select("now.*", "then").withColumn("month", month_of(parse_pos_time(F.col("date_text"))))
    new, gone = F.col("then").isNull(), F.coalesce(F.col("status") == "Cancelled", F.lit(False))
    sums = {
        "reported": F.col("then"),
        "late": F.when(new, F.col("amount")),
        "cancelled": F.when(~new & gone, -F.col("then")),
        "corrected": F.when(~new & ~gone, F.col("amount") - F.col("then")),
        "current": F.col("amount"),
    }
    return receipts.groupBy("store_id", "month").agg(*[sum_or_zero(c, "decimal(28,2)").alias(n) for n, c in sums.items()])


def receipt_name_resolution(receipts: DataFrame, customers: DataFrame) -> DataFrame:
    """Match each distinct receipt name to a customer record, exactly or after normalisation.

    Normalisation (NFC, lower case, trimmed, single spaces) runs on distinct
    names only. ``ambiguous`` means two or more records tie at the first level
    that matches at all.
    """
    names = receipts.filter(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("n_receipts"))
    recs = customers.filter(F.col("customer_name").isNotNull()).select("customer_id", "customer_name")
    exact = recs.groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("n_exact"), F.min("customer_id").alias("exact_id"))
    by_norm = recs.groupBy(normalise_name(F.col("customer_name")).alias("norm")).agg(
        F.count(F.lit(1)).alias("n_norm"), F.min("customer_id").alias("norm_id"))
    named = names.withColumn("norm", normalise_name(F.col("customer_name")))
    joined = named.join(exact, "customer_name", "left").join(by_norm, "norm", "left")
    n_exact = F.coalesce("n_exact", F.lit(0))
    n_norm = F.coalesce("n_norm", F.lit(0))
    status = (
        F.when(n_exact == 1, "exact")
        .when(n_exact >= 2, "ambiguous")
        .when(n_norm == 1, "normalised")
        .when(n_norm >= 2, "ambiguous")
        .otherwise("none")
    )
    return joined.select(
        "customer_name",
        status.alias("match_status"),
        F.when(n_exact == 1, F.col("exact_id")).when((n_exact == 0) & (n_norm == 1), F.col("norm_id"))
        .alias("customer_id"),
        F.col("n_receipts").cast("bigint"),
    )
