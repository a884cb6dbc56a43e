"""Aggregates for interactive exploration at full scale.

Quantiles use the Greenwald-Khanna summary behind ``percentile_approx``. The
district view and the provider leaderboard promise counts within a few percent
for every group, small ones included, where a sketch that tight would hold more
registers than there are ids. They count exactly: distinct (group, order) rows,
then a count, one extra shuffle keyed by the order id and so free of skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY (the view promises n / 100).
QUANTILE_ACCURACY = 10_000


def approx_district_distinct_orders(b2c_facts: DataFrame) -> DataFrame:
    """Distinct orders per day and delivery district (counted exactly, see above)."""
    group = ("order_date", "delivery_state_code", "delivery_district")
    orders = b2c_facts.select(*group, "network_order_id").distinct()
    return orders.groupBy(*group).agg(F.count("network_order_id").cast("double").alias("approx_orders"))


def approx_items_quantiles(b2c_facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of items per fact row, per month and category label."""
    q = F.percentile_approx("total_items", [0.5, 0.9, 0.99], accuracy)
    agg = (
        b2c_facts.select(
            F.year("order_date").alias("order_year"),
            F.month("order_date").alias("order_month"),
            F.col("consolidated_categories").alias("category"),
            "total_items",
        )
        .groupBy("order_year", "order_month", "category")
        .agg(q.alias("_q"))
    )
    return agg.select(
        "order_year",
        "order_month",
        "category",
        F.col("_q")[0].alias("p50_items"),
        F.col("_q")[1].alias("p90_items"),
        F.col("_q")[2].alias("p99_items"),
    )


def approx_top_providers(b2c_facts: DataFrame, k: int = 20) -> DataFrame:
    """Monthly top ``k`` retail providers by distinct orders (counted exactly, see above).

    The ranking window is partitioned by month and runs over one row per
    provider and month, so its size follows the number of providers, not
    orders.
    """
    triples = (
        b2c_facts.where(F.col("provider_key").isNotNull() & F.col("network_order_id").isNotNull())
        .select(F.trunc("order_date", "month").alias("month_start"), "provider_key", "network_order_id")
        .distinct()
    )
    per_provider = triples.groupBy("month_start", "provider_key").agg(
        F.count(F.lit(1)).cast("double").alias("approx_orders")
    )
    rank = F.row_number().over(Window.partitionBy("month_start").orderBy(F.desc("approx_orders"), F.asc("provider_key")))
    return (
        per_provider.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= k)
        .select("month_start", "rank", "provider_key", "approx_orders")
    )
