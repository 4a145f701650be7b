"""Estimates and models over receipts and customer records.

* approximate distinct customers and ticket quantiles for very large data,
* customer identity clusters (records linked by name or phone, transitively),
* recency/frequency/spend segments,
* churn-risk scores learned from past visit histories,
* a per-store daily revenue forecast by weekday and holiday.

All of them are Spark aggregates, joins and windows over distributed data; the
only driver-side values are one-row thresholds, a convergence count per
iteration and a fitted model's coefficients.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sudsworks.functions import month_of, normalise_name, normalise_phone
from sudsworks.operators.graph import connected_components, spread_join
from sudsworks.plans.warehouse import new_run_folder

TOTAL = "decimal(28,2)"


# ---------------------------------------------------------------- approximations

def approx_monthly_unique_customers(receipts: DataFrame) -> DataFrame:
    """Distinct customer names per month, estimated with one theta sketch per month.

    Walk-ins count as one. The sketch keeps up to 2^14 hashed names, so months with
    fewer names are exact and larger ones are about 1% off. It skips empty texts, hence the sign in front of each name.
    """
    walk_ins = F.max(F.when(F.col("customer_name").isNull(), 1).otherwise(0))
    names = F.expr("theta_sketch_estimate(theta_sketch_agg(concat('=', customer_name), 14))")
    return receipts.groupBy(month_of(F.col("timestamp")).alias("month")).agg(
        (names + walk_ins).cast("bigint").alias("n_customers_est")).orderBy("month")


def approx_ticket_quantiles(receipts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of receipt gross per month.

    ``percentile_approx`` returns an actual value of the month whose rank is
    within ``1/accuracy`` of the count from the exact rank.
    """
    q = F.percentile_approx("gross_sales", [0.5, 0.9], accuracy)
    return receipts.groupBy(month_of(F.col("timestamp")).alias("month")).agg(q.alias("q")).select(
        "month", F.col("q")[0].cast("decimal(18,2)").alias("p50"), F.col("q")[1].cast("decimal(18,2)").alias("p90"))


# ---------------------------------------------------------------- identity clusters

def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Group records linked by equal normalised name or phone, transitively.

    Every record is linked to the least id that shares its name or its phone, which
    joins the same groups as all pairs would; see ``connected_components``.
    """
    recs = customers.select(F.col("customer_id").cast("bigint").alias("id"), "customer_name", "phone") \
        .filter(F.col("id").isNotNull())
    name_key = normalise_name(F.col("customer_name"))
    phone_key = normalise_phone(F.col("phone"))
    links = recs.select("id", F.concat(F.lit("n:"), name_key).alias("key")).filter(
        name_key.isNotNull() & (name_key != "")).unionByName(
        recs.select("id", F.concat(F.lit("p:"), phone_key).alias("key")).filter(
            phone_key.isNotNull() & (phone_key != ""))).distinct()
    first = links.groupBy("key").agg(F.min("id").alias("first"))
    pairs = spread_join(links, first, "key", "id").select(F.col("id").alias("a"), F.col("first").alias("b"))
    labels = recs.select("id").join(connected_components(pairs).hint("merge"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes.hint("merge"), "label").select(
        F.col("id").cast("string").alias("customer_id"), F.col("label").cast("string").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"))


# ---------------------------------------------------------------- segments

def rfm_table(receipts: DataFrame, as_of=None) -> DataFrame:
    """Per named customer: days since last visit, receipts and spend, as of a date."""
    named = receipts.filter(F.col("customer_name").isNotNull())
    per = named.groupBy("customer_name").agg(
        F.min(F.to_date("timestamp")).alias("first_day"),
        F.max(F.to_date("timestamp")).alias("last_day"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("gross_sales").cast(TOTAL).alias("monetary"),
    )
    if as_of is None:
        ref = named.agg(F.max(F.to_date("timestamp")).alias("as_of"))
    else:
        ref = receipts.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("as_of"))
    return per.select("*", ref.scalar().alias("as_of")).select(
        "customer_name", "as_of", F.datediff("as_of", "last_day").alias("recency_days"), "frequency", "monetary",
        F.datediff("as_of", "first_day").alias("known_days"))


# A customer is new for this many days after the first visit.
NEW_DAYS = 90
SEGMENTS = ("champions", "loyal", "new", "at_risk", "hibernating", "regular")


def customer_segments(receipts: DataFrame, as_of=None, accuracy: int = 10000) -> DataFrame:
    """Score recency, frequency and spend 1 to 5 by quintile and name a behaviour segment.

    Quintile bounds come from one ``percentile_approx`` aggregate (one row,
    joined to every customer), so no window orders all customers in one task.
    Recent buyers score high on recency.
    """
    rfm = rfm_table(receipts, as_of)
    probs = [0.2, 0.4, 0.6, 0.8]
    bounds = rfm.agg(
        F.percentile_approx("recency_days", probs, accuracy).alias("rb"),
        F.percentile_approx("frequency", probs, accuracy).alias("fb"),
        F.percentile_approx(F.col("monetary").cast("double"), probs, accuracy).alias("mb"),
    )

    def score(value: Column, b: str, higher_is_better: bool = True) -> Column:
        s = F.lit(1)
        for i in range(4):
            s = s + F.when(value > F.col(b)[i], 1).otherwise(0)
        return (s if higher_is_better else F.lit(6) - s).cast("int")

    scored = rfm.select("*", bounds.select(F.struct("rb", "fb", "mb")).scalar().alias("b")).select(
        "*", F.col("b.rb").alias("rb"), F.col("b.fb").alias("fb"), F.col("b.mb").alias("mb")).select(
        "customer_name", "as_of", "recency_days", "frequency", "monetary", "known_days",
        score(F.col("recency_days"), "rb", higher_is_better=False).alias("r_score"),
        score(F.col("frequency"), "fb").alias("f_score"),
        score(F.col("monetary").cast("double"), "mb").alias("m_score"),
    )
    r, f = F.col("r_score"), F.col("f_score")
    segment = (
        F.when((r >= 4) & (f >= 4), "champions")
        .when(f >= 4, "loyal")
        .when((r >= 4) & (f <= 2) & (F.col("known_days") <= NEW_DAYS), "new")
        .when((r <= 2) & (f >= 3), "at_risk")
        .when((r <= 2) & (f <= 2), "hibernating")
        .otherwise("regular")
    )
    return scored.select("*", segment.alias("segment"))


# ---------------------------------------------------------------- churn risk

FEATURES = ("recency_days", "frequency", "log_monetary", "tenure_days", "mean_gap_days", "recent_visits")


def visit_days(receipts: DataFrame) -> DataFrame:
    """Receipts reduced to one row per customer (walk-ins as one) and day."""
    return receipts.groupBy("customer_name", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("gross_sales").cast("double").alias("spent"))


def churn_states(days: DataFrame, cutoffs: Sequence[dt.date], horizon_days: int = 60, active_days: int = 180) -> DataFrame:
    """Each named customer as known at each of the ``cutoffs``, if active in the ``active_days`` before it.

    Features use days strictly before the cut-off. ``label`` is 1 for those without a visit in the
    ``horizon_days`` from then on; it means nothing for a cut-off whose horizon is not over.
    """
    cut, day = F.col("as_of"), F.col("day")
    rows = days.filter(F.col("customer_name").isNotNull()).withColumn("as_of", F.explode(F.array(*[F.lit(c) for c in cutoffs])))
    past = day < cut
    per = rows.filter(day < F.date_add(cut, horizon_days)).groupBy("as_of", "customer_name").agg(
        F.min(F.when(past, day)).alias("first_day"),
        F.max(F.when(past, day)).alias("last_day"),
        F.sum(F.when(past, F.col("n"))).alias("n"),
        F.sum(F.when(past, F.col("spent"))).alias("spent"),
        F.sum(F.when(past & (day >= F.date_sub(cut, 90)), F.col("n")).otherwise(0)).alias("recent"),
        F.min(F.when(past, 1.0).otherwise(0.0)).alias("label"),
    ).filter(F.datediff(cut, "last_day") <= active_days)
    tenure = F.datediff("last_day", "first_day")
    return per.select(
        "as_of",
        "customer_name",
        F.datediff(cut, "last_day").cast("double").alias("recency_days"),
        F.col("n").cast("double").alias("frequency"),
        F.log1p(F.greatest(F.col("spent"), F.lit(0.0))).alias("log_monetary"),
        tenure.cast("double").alias("tenure_days"),
        (tenure / F.greatest(F.col("n") - 1, F.lit(1))).cast("double").alias("mean_gap_days"),
        F.col("recent").cast("double").alias("recent_visits"),
        "label",
    )


def fit_churn_model(train: DataFrame):
    """Logistic regression on standardised visit features (Spark MLlib)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)


def churn_risk_scores(receipts: DataFrame, horizon_days: int = 60, active_days: int = 180, as_of=None,
                      past_cutoffs: int = 3) -> DataFrame:
    """Chance that each active customer does not return within ``horizon_days``.

    The model learns from the customers as they stood at ``past_cutoffs`` earlier dates, one horizon apart,
    whose outcomes are known, and scores those active in the ``active_days`` before ``as_of``
    (default: the day after the last receipt). Without earlier customers to learn from there are no scores.
    Receipts are read once; what follows works on customers' days, written to shared storage.
    """
    from pyspark.ml.functions import vector_to_array

    spark, folder = receipts.sparkSession, new_run_folder(receipts.sparkSession, "churn")
    visit_days(receipts).write.parquet(f"{folder}/days")
    days = spark.read.parquet(f"{folder}/days")
    if as_of is None:
        as_of = (days.agg(F.max("day")).first()[0] or dt.date.today()) + dt.timedelta(days=1)
    cutoffs = [as_of - dt.timedelta(days=horizon_days * k) for k in range(past_cutoffs + 1)]
    churn_states(days, cutoffs, horizon_days, active_days).write.parquet(f"{folder}/states")
    states = spark.read.parquet(f"{folder}/states")
    now = F.col("as_of") == F.lit(as_of)
    if states.filter(~now).isEmpty():
        return spark.createDataFrame([], "customer_name string, as_of date, recency_days int, n_visits bigint, churn_risk double")
    return fit_churn_model(states.filter(~now)).transform(states.filter(now)).select(
        "customer_name",
        "as_of",
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("n_visits"),
        vector_to_array("probability")[1].alias("churn_risk"),
    )


# ---------------------------------------------------------------- forecast

def daily_store_revenue(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("store_id", F.to_date("timestamp").alias("day")).agg(
        F.sum(F.col("gross_sales").cast("double")).alias("revenue"))


def upcoming_holidays(holidays: DataFrame) -> DataFrame:
    """The calendar's days, and those of the year after it for holidays that keep their date every year."""
    days = holidays.select(F.col("holiday_date").alias("day")).distinct()
    years = days.agg(F.count_distinct(F.year("day"))).scalar()
    kept = days.groupBy(F.date_format("day", "MM-dd")).agg(F.count(F.lit(1)).alias("n"), F.max("day").alias("day"))
    return days.union(kept.filter((F.col("n") == years) & (F.col("n") > 1)).select(F.add_months("day", 12)))


def daily_revenue_forecast(receipts: DataFrame, holidays: DataFrame, horizon_days: int = 28,
                           half_life_days: int = 28, until=None) -> DataFrame:
    """Forecast each store's daily revenue for the ``horizon_days`` after its last trading day.

    For each store and weekday the level is the mean of all its ordinary
    (non-holiday) trading days on that weekday, each weighted half as much as one
    ``half_life_days`` later; a holiday multiplies it by the store's historical
    holiday-to-ordinary revenue ratio. ``until`` (a date) cuts the history, for
    back-testing.
    """
    daily = daily_store_revenue(receipts)
    if until is not None:
        daily = daily.filter(F.col("day") < F.lit(until).cast("date"))
    # the calendar has a few dates per year: bounded, so broadcast
    hol = F.broadcast(upcoming_holidays(holidays).withColumn("is_holiday", F.lit(True)))
    tagged = daily.join(hol, "day", "left").select(
        "store_id", "day", "revenue", F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"),
        F.weekday("day").alias("wd"))
    age = F.datediff(F.max("day").over(Window.partitionBy("store_id", "wd")), "day")
    weighted = tagged.filter(~F.col("is_holiday")).withColumn("weight", F.pow(F.lit(0.5), age / half_life_days))
    level = weighted.groupBy("store_id", "wd").agg(
        (F.sum(F.col("revenue") * F.col("weight")) / F.sum("weight")).alias("level"))
    ratio = tagged.groupBy("store_id").agg(
        F.coalesce(F.try_divide(F.avg(F.when(F.col("is_holiday"), F.col("revenue"))),
                                F.avg(F.when(~F.col("is_holiday"), F.col("revenue")))), F.lit(1.0))
        .alias("holiday_ratio"),
        F.max("day").alias("last_day"),
    )
    future = ratio.select(
        "store_id", "holiday_ratio",
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("day"))
    return future.withColumn("wd", F.weekday("day")).join(level, ["store_id", "wd"], "left").join(
        hol, "day", "left").select(
        "store_id", "day",
        (F.weekday("day") + 1).cast("int").alias("weekday"),
        F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"),
        (F.coalesce("level", F.lit(0.0)) * F.when(F.col("is_holiday"), F.col("holiday_ratio")).otherwise(1.0))
        .alias("forecast_revenue"),
    ).orderBy("store_id", "day")
