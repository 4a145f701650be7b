"""What is sold: the items on each receipt at the price that held when they were sold, and items often sold together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sudsworks.functions import month_of

TOTAL = "decimal(28,2)"

# Labels at the till -> catalog names, where they differ. An extra dry also depends on the machine.
CATALOG_NAMES = {
    "Wash": "Regular Wash",
    "Dry": "Regular Dry",
    "Ariel Liquid Detergent": "Ariel Detergent",
    "Downy Fabcon": "Downey Fabcon",
}
UNEXPLAINED = "Unexplained"
ITEM = r"(?s)^[0-9]+ x (.+)$"


def _pieces(description: Column) -> Column:
    """The listed pieces of a description, in front of its note."""
    return F.transform(F.split(F.split(description, r" \| NOTE:", 2)[0], ","), lambda p: F.trim(p))


def sold_items(receipts: DataFrame) -> DataFrame:
    """``timestamp``, ``service`` and ``quantity`` of every item (negative on refunds), and one row per receipt with its ``gross``."""
    pieces = _pieces(F.col("description"))
    items = F.transform(pieces, lambda p: F.regexp_extract(p, r"(?s)^([0-9]+) x .+$", 1))
    labels = F.transform(pieces, lambda p: F.regexp_extract(p, ITEM, 1))
    listed = F.filter(F.arrays_zip(items.alias("n"), labels.alias("label")), lambda x: x["n"] != "")
    whole = F.array(F.struct(F.lit(None).cast("string").alias("n"), F.lit(None).cast("string").alias("label")))
    rows = receipts.select("timestamp", "gross_sales", "is_titan", F.explode(F.concat(whole, F.coalesce(listed, F.array()))).alias("x"))
    label = F.col("x.label")
    name = F.when(label == "Extra Dry", F.when(F.col("is_titan"), "Extra TITAN Dry").otherwise("Extra Regular Dry"))
    for till, catalog in CATALOG_NAMES.items():
        name = name.when(label == till, catalog)
    sign = F.when(F.col("gross_sales") < 0, -1).otherwise(1)
    return rows.select("timestamp", name.otherwise(label).alias("service"), (F.col("x.n").cast("bigint") * sign).alias("quantity"),
                       F.when(label.isNull(), F.col("gross_sales")).alias("gross"))


def service_revenue(receipts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items and revenue per month and service; a row ``Unexplained`` brings each month up to its gross sales.

    The catalog is brought to one row per name, with all its versions, so an item meets one row
    and picks the version valid at its time: of several, the one created last.
    """
    version = F.struct("created_at", "id", "deleted_at", "cost")
    prices = catalog.groupBy(F.col("name").alias("service")).agg(F.sort_array(F.collect_list(version), asc=False).alias("versions"))
    at = F.col("timestamp")
    valid = F.filter("versions", lambda v: (v["created_at"] <= at) & (v["deleted_at"].isNull() | (v["deleted_at"] > at)))
    priced = sold_items(receipts).join(prices, "service", "left").withColumn("price", F.get(valid, F.lit(0))["cost"])
    sums = priced.filter(F.col("service").isNull() | F.col("price").isNotNull()).groupBy(month_of(at).alias("month"), "service").agg(
        F.sum("quantity").alias("quantity"), F.sum(F.col("quantity") * F.col("price")).cast(TOTAL).alias("revenue"), F.sum("gross").cast(TOTAL).alias("gross"))
    explained = F.coalesce(F.sum("revenue").over(Window.partitionBy("month")), F.lit(0))
    rest = F.col("service").isNull()
    return sums.withColumn("explained", explained).select(
        "month", F.coalesce("service", F.lit(UNEXPLAINED)).alias("service"), F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
        F.when(rest, F.col("gross") - F.col("explained")).otherwise(F.col("revenue")).cast(TOTAL).alias("revenue"))


def popular_item_combinations(receipts: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``k`` sets of items sold together most often, for each shop and month, with their estimated number of receipts.

    Each shop and month has one sketch of its frequent sets, which tasks fill apart and merge. It is exact for up to about 0.75 x
    ``tracked`` different sets; beyond that, an estimate is off by at most about 3.5 / ``tracked`` of the receipts.
    """
    labels = F.array_remove(F.transform(_pieces(F.col("description")), lambda p: F.regexp_extract(p, ITEM, 1)), "")
    sets = receipts.select("store_id", month_of(F.col("timestamp")).alias("month"), F.array_join(F.array_sort(F.array_distinct(labels)), ", ").alias("items"))
    top = F.expr(f"approx_top_k(items, {k}, {tracked})")
    return sets.filter("items != ''").groupBy("store_id", "month").agg(top.alias("top")).select("store_id", "month", F.inline("top")).select(
        "store_id", "month", F.col("item").alias("items"), F.col("count").alias("n_receipts_est"))
