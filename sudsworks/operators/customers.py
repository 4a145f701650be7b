"""Customer metrics: profiles, counts, retention, churn and monthly cohorts.

Receipts carry no customer id, so the customer's name as typed at the till is
the key, compared exactly. A missing name (a walk-in) is one more customer in
counts, groups and sets, and is dropped from joins and cohorts.

Skew: one account can hold a large share of all receipts. Every per-customer
metric is an aggregate with a partial step, so that account reaches the
shuffle as one partial row per task. Retention and cohort logic first reduce
receipts to distinct ``(month, name)`` pairs (at most one row per customer and
month) and only then use windows partitioned by name or month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sudsworks.functions import count_distinct_with_null, month_of, normalise_name, sum_or_zero

TOTAL = "decimal(28,2)"

# A loyalty reward is given every this many folded loads.
PROMO_CYCLE = 10


def visit_sums() -> list[Column]:
    """Sums and bounds of a customer's receipts."""
    return [
        sum_or_zero(F.col("gross_sales"), TOTAL).alias("total_spent"),
        sum_or_zero(F.col("discounts"), TOTAL).alias("total_discount"),
        sum_or_zero(F.col("n_fold"), "bigint").alias("total_loads"),
        F.count(F.lit(1)).alias("n_transactions"),
        F.min("timestamp").alias("first_visit"),
        F.max("timestamp").alias("last_visit"),
    ]


def customer_visits(receipts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sums, bounds and days of each customer's receipts; such rows can be added up further."""
    return receipts.groupBy(*by, "customer_name").agg(*visit_sums(), F.collect_set(F.to_date("timestamp")).alias("visits"))


def monthly_visits(receipts: DataFrame, month: str) -> DataFrame:
    """The ``customer_visits`` of each month, where the column ``month`` holds the first day of the receipt's month.

    A group's days are the bits of one number until all are known, which takes far less work than a set of dates.
    """
    day = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth("timestamp"))
    sums = receipts.groupBy(month, "customer_name").agg(*visit_sums(), F.coalesce(F.bit_or(day), F.lit(0).cast("bigint")).alias("_days"))
    days = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda d: F.getbit("_days", d) == 1)
    return sums.withColumn("visits", F.transform(days, lambda d: F.date_add(F.col(month), d - 1))).drop("_days")


def add_up_visits(parts: DataFrame) -> DataFrame:
    """One row per customer from the ``customer_visits`` of separate groups of receipts."""
    return parts.groupBy("customer_name").agg(
        *[F.sum(c).cast(TOTAL).alias(c) for c in ("total_spent", "total_discount")],
        *[F.sum(c).alias(c) for c in ("total_loads", "n_transactions")],
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
        F.array_distinct(F.flatten(F.collect_list("visits"))).alias("visits"),
    )


def described_profiles(visits: DataFrame, promo_cycle: int = PROMO_CYCLE) -> DataFrame:
    """Profiles from one ``customer_visits`` row per customer."""
    return visits.select(
        "customer_name", "total_spent",
        (F.col("total_spent").cast("double") / F.col("n_transactions")).alias("mean_transaction_value"),
        "total_discount", "total_loads", "n_transactions", "first_visit", "last_visit",
        F.sort_array("visits").alias("visits"),
        F.timestamp_diff("DAY", F.col("first_visit"), F.col("last_visit")).cast("bigint").alias("tenure"),
        (F.col("total_spent") - F.col("total_discount")).cast(TOTAL).alias("lifetime_value"),
        (F.lit(promo_cycle) - F.pmod(F.col("total_loads"), F.lit(promo_cycle))).cast("int").alias("loads_until_promo"),
    )


def customer_profiles(receipts: DataFrame, promo_cycle: int = PROMO_CYCLE) -> DataFrame:
    """Per customer name: spend, discounts, loads, visits, tenure, lifetime value, loads until the reward.

    ``tenure`` counts whole 24-hour periods from first to last visit.
    ``loads_until_promo`` is ``cycle - (loads mod cycle)``, so 1 to ``cycle``, never 0.
    """
    return described_profiles(customer_visits(receipts), promo_cycle)


def promo_due_customers(profiles: DataFrame) -> DataFrame:
    """Named customers one folded load away from their loyalty reward."""
    return profiles.filter((F.col("loads_until_promo") == 1) & F.col("customer_name").isNotNull()).select(
        "customer_name", "total_loads", "n_transactions", "last_visit")


def client_directory(profiles: DataFrame, customers: DataFrame) -> DataFrame:
    """Profiles joined to customer records by exact name, with id, phone and address.

    Each record with a matching name gives a row, so namesakes share one profile.
    """
    named = profiles.filter(F.col("customer_name").isNotNull())
    recs = customers.select("customer_id", "customer_name", "phone", "address").filter(
        F.col("customer_name").isNotNull())
    return recs.join(named, "customer_name", "inner").select(
        "customer_id", "customer_name", "phone", "address", "total_spent", "total_discount",
        "total_loads", "n_transactions", "last_visit", "visits", "tenure", "lifetime_value",
        "loads_until_promo",
    )


def customer_count(customers: DataFrame) -> DataFrame:
    """Distinct customer names in the customer list; NULL counts as one more."""
    return customers.agg(F.coalesce(count_distinct_with_null(F.col("customer_name")), F.lit(0)).cast("bigint")
                         .alias("n_customers"))


def returning_customer_count(receipts: DataFrame, threshold: float = 100, min_count: int = 2) -> DataFrame:
    """Customer names (walk-ins as one) with at least ``min_count`` receipts grossing above ``threshold``."""
    per = receipts.filter(F.col("gross_sales") > F.lit(threshold)).groupBy("customer_name").count()
    return per.agg(F.count_if(F.col("count") >= min_count).cast("bigint").alias("n_returning")).select(
        F.coalesce("n_returning", F.lit(0)).cast("bigint").alias("n_returning"))


def global_retention(n_returning: DataFrame, n_customers: DataFrame) -> DataFrame:
    """Returning customers over customers; churn is one minus that. Both one-row inputs."""
    both = n_returning.select("n_returning", n_customers.scalar().alias("n_customers"))
    rate = F.try_divide(F.col("n_returning").cast("double"),
                        F.when(F.col("n_customers") != 0, F.col("n_customers").cast("double")))
    return both.select(rate.alias("retention_rate"), (F.lit(1.0) - rate).alias("churn_rate"))


def monthly_activity(receipts: DataFrame) -> DataFrame:
    """Receipts per ``(month, customer_name)``: the base of every retention metric."""
    return receipts.groupBy(month_of(F.col("timestamp")).alias("month"), "customer_name").agg(
        F.count(F.lit(1)).alias("n_receipts"))


def active_customers(receipts: DataFrame) -> DataFrame:
    """Distinct ``(month, customer_name)`` pairs, in no order."""
    return receipts.select(month_of(F.col("timestamp")).alias("month"), "customer_name").distinct()


def monthly_active_customers(receipts: DataFrame) -> DataFrame:
    """Who bought in each month, oldest month first."""
    return active_customers(receipts).orderBy("month", "customer_name")


def monthly_unique_customers(receipts: DataFrame) -> DataFrame:
    """Distinct customer names per month (walk-ins as one), oldest month first."""
    return receipts.groupBy(month_of(F.col("timestamp")).alias("month")).agg(
        count_distinct_with_null(F.col("customer_name")).alias("n_customers")).orderBy("month")


def _observed_month_pairs(active: DataFrame) -> DataFrame:
    """``(month, previous_month)`` for each observed month but the first.

    One row per calendar month with receipts, so the unpartitioned ``lag`` runs
    over a few dozen rows, and the result is small enough to broadcast.
    """
    months = active.select("month").distinct()
    return months.select(
        "month", F.lag("month").over(Window.orderBy("month")).alias("previous_month")
    ).filter(F.col("previous_month").isNotNull())


def lost_customers(active: DataFrame) -> DataFrame:
    """Customers active in the previous observed month but not in this one.

    ``active`` holds distinct ``(month, customer_name)`` pairs. Months without
    receipts are skipped, so April is compared with February when March is empty.
    """
    pairs = _observed_month_pairs(active)
    carried = active.join(
        F.broadcast(pairs.withColumnRenamed("month", "next_month").withColumnRenamed("previous_month", "month")),
        "month",
    ).select(F.col("next_month").alias("month"), F.col("month").alias("previous_month"), "customer_name")
    still = active.select(F.col("month").alias("m"), F.col("customer_name").alias("n"))
    cond = (carried["month"] == still["m"]) & carried["customer_name"].eqNullSafe(still["n"])
    return carried.join(still, cond, "left_anti")


def monthly_churn(active: DataFrame) -> DataFrame:
    """Churn and retention between consecutive observed months, oldest first.

    One pass over the distinct ``(month, customer_name)`` pairs: each pair looks up
    the customer's next month, and counts of (month, next month) say how many
    stayed. What is left has one row per month.
    """
    following = F.lead("month").over(Window.partitionBy("customer_name").orderBy("month"))
    steps = active.select("month", following.alias("next_month")).groupBy("month", "next_month").agg(
        F.count(F.lit(1)).alias("n"))
    step = F.when(F.col("next_month").isNotNull(), F.struct("next_month", "n"))
    months = steps.groupBy("month").agg(
        F.sum("n").alias("active_customers"), F.map_from_entries(F.collect_list(step)).alias("came_next"))
    by_month = Window.orderBy("month")
    pairs = months.select(
        "month", "active_customers",
        F.lag("active_customers").over(by_month).alias("before"),
        F.lag("came_next").over(by_month).alias("came_next"),
    ).filter(F.col("before").isNotNull())
    lost = F.col("before") - F.coalesce(F.try_element_at("came_next", F.col("month")), F.lit(0))
    return pairs.select("month", lost.alias("lost_customers"), "active_customers", (lost / F.col("before")).alias("churn_rate")).select(
        "*", (F.lit(1.0) - F.col("churn_rate")).alias("retention_rate")).orderBy("month")


def churn_rates_long(churn: DataFrame) -> DataFrame:
    """Fold churn and retention rates into ``(month, label, rate)`` rows."""
    return churn.unpivot("month", ["churn_rate", "retention_rate"], "label", "rate")


def _cohort_index(order_period: Column, cohort_period: Column) -> Column:
    return (
        (F.year(order_period) - F.year(cohort_period)) * 12 + (F.month(order_period) - F.month(cohort_period))
    ).cast("int")


def assign_cohorts(receipts: DataFrame) -> DataFrame:
    """Named receipts tagged with their month, the customer's first month and the months between.

    The first month is worked out once per name and month and joined back on
    both, so the receipts of a very busy account spread over its months.
    """
    named = receipts.filter(F.col("customer_name").isNotNull()).select(
        "receipt_id", "customer_name", month_of(F.col("timestamp")).alias("order_period"))
    first = named.select("customer_name", "order_period").distinct().withColumn(
        "cohort_period", F.min("order_period").over(Window.partitionBy("customer_name")))
    return named.join(first, ["customer_name", "order_period"]).select(
        "receipt_id", "customer_name", "order_period", "cohort_period",
        _cohort_index(F.col("order_period"), F.col("cohort_period")).alias("cohort_index"),
    )


def named_activity(active: DataFrame) -> DataFrame:
    """Distinct named ``(month, customer_name)`` pairs with the customer's first month."""
    named = active.filter(F.col("customer_name").isNotNull()).select("month", "customer_name")
    return named.select(
        "month", "customer_name",
        F.min("month").over(Window.partitionBy("customer_name")).alias("cohort_period"),
    )


def cohort_counts(active: DataFrame) -> DataFrame:
    """Distinct customers per cohort (first month) and month index, ordered."""
    tagged = named_activity(active)
    return tagged.groupBy(
        "cohort_period", _cohort_index(F.col("month"), F.col("cohort_period")).alias("cohort_index")
    ).agg(F.count(F.lit(1)).alias("n_customers")).orderBy("cohort_period", "cohort_index")


def cohort_sizes(counts: DataFrame) -> DataFrame:
    """New customers per month, labelled like ``Jan 2025``."""
    return counts.filter(F.col("cohort_index") == 0).select(
        "cohort_period",
        F.date_format("cohort_period", "MMM yyyy").alias("cohort_label"),
        F.col("n_customers").alias("new_customers"),
    ).orderBy("cohort_period")


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Each cohort cell over the cohort's size at index 0."""
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_period"))
    return counts.select(
        "cohort_period", "cohort_index", "n_customers",
        (F.col("n_customers") / size).cast("double").alias("retention"),
    )


def cohort_matrix(retention: DataFrame, indexes: range | list[int] = range(24)) -> DataFrame:
    """One row per cohort, one column ``m<k>`` per month index; gaps stay NULL.

    The index list is a parameter, so no extra job is needed to find the columns.
    """
    idx = list(indexes)
    wide = retention.groupBy("cohort_period").pivot("cohort_index", idx).agg(F.first("retention"))
    return wide.select("cohort_period", *[F.col(f"`{k}`").cast("double").alias(f"m{k}") for k in idx]).orderBy(
        "cohort_period")


def new_vs_returning(activity: DataFrame) -> DataFrame:
    """New and returning named customers per month, and walk-in receipts.

    ``activity`` is ``monthly_activity``: receipts per ``(month, customer_name)``.
    """
    first = F.min("month").over(Window.partitionBy("customer_name"))
    tagged = activity.select(
        "month", "customer_name", "n_receipts",
        F.when(F.col("customer_name").isNotNull(), first).alias("first_month"),
    )
    return tagged.groupBy("month").agg(
        F.count_if(F.col("customer_name").isNotNull() & (F.col("month") == F.col("first_month")))
        .cast("bigint").alias("new_customers"),
        F.count_if(F.col("customer_name").isNotNull() & (F.col("month") > F.col("first_month")))
        .cast("bigint").alias("returning_customers"),
        sum_or_zero(F.when(F.col("customer_name").isNull(), F.col("n_receipts")), "bigint").alias("walk_in_receipts"),
    ).orderBy("month")


def customer_geography(latest_exports: DataFrame) -> DataFrame:
    """Customers per province and city as written; NULLs are one value each."""
    return latest_exports.groupBy("province", "city").agg(F.count(F.lit(1)).alias("n_customers"))


def customer_roster(customers: DataFrame) -> DataFrame:
    """Customer names in ascending code-point order, NULL first; namesakes repeat."""
    return customers.select("customer_name").orderBy(F.col("customer_name").asc_nulls_first())


def visit_intervals(receipts: DataFrame) -> DataFrame:
    """Per named customer: visit days and the days between consecutive visit days.

    Receipts are first reduced to distinct ``(name, day)`` pairs, so the window
    by name holds at most one row per trading day, whatever the customer's volume.
    Customers with one visit day have NULL gaps.
    """
    days = receipts.filter(F.col("customer_name").isNotNull()).select(
        "customer_name", F.to_date("timestamp").alias("day")).distinct()
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("customer_name").orderBy("day")))
    gaps = days.select("customer_name", "day", gap.alias("gap"))
    return gaps.groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.avg(F.col("gap").cast("double")).alias("mean_gap_days"),
        F.median(F.col("gap").cast("double")).alias("median_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
        F.max("day").alias("last_visit_day"),
    )


def customer_acquisition(cards: DataFrame, customers: DataFrame) -> DataFrame:
    """New customers per month and source of their first sign-up card, and how many were referred by another customer.

    Only cards that name a referrer meet the customer list. Sources are brought to one spelling
    after counting, when few are left.
    """
    first = cards.groupBy("customer_id").agg(F.min(F.struct("signed_on", "card_id", "source", "referrer_id")).alias("c")).select(
        "customer_id", F.trunc("c.signed_on", "month").alias("month"), "c.source", "c.referrer_id")
    referred = first.filter(F.col("referrer_id") != F.col("customer_id")).join(
        customers.select(F.col("customer_id").alias("referrer_id")), "referrer_id", "left_semi")
    counted = first.select("month", "source", F.lit(1).alias("n"), F.lit(0).alias("r")).union(
        referred.select("month", "source", F.lit(0), F.lit(1))).groupBy("month", "source").agg(F.sum("n").alias("n"), F.sum("r").alias("r"))
    sources = counted.groupBy("month", F.nullif(normalise_name(F.col("source")), F.lit("")).alias("source")).agg(
        F.sum("n").alias("n_customers"), F.sum("r").alias("n_referred"))
    return sources.select(
        "month", "source", "n_customers", (F.col("n_customers") / F.sum("n_customers").over(Window.partitionBy("month"))).alias("share"),
        "n_referred", (F.col("n_referred") / F.col("n_customers")).alias("referred_share"))


def recent_customer_spend(receipts: DataFrame, span: int = 90) -> DataFrame:
    """What each named customer spent on every visit day, and had spent in the ``span`` calendar days before it.

    Receipts are first added up by customer and day, so the window holds at most one row per customer and day.
    """
    days = receipts.filter(F.col("customer_name").isNotNull()).groupBy("customer_name", F.to_date("timestamp").alias("visit_day")).agg(
        sum_or_zero(F.col("gross_sales"), TOTAL).alias("day_spend"))
    before = Window.partitionBy("customer_name").orderBy(F.unix_date("visit_day")).rangeBetween(-span, -1)
    return days.select("*", F.coalesce(F.sum("day_spend").over(before), F.lit(0)).cast(TOTAL).alias("recent_spend"), F.count("*").over(before).alias("recent_visits"))
