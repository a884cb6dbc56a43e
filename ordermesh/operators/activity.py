"""Distinct counts over many days from small sketches of each day.

A sketch holds up to a fixed number of registers however many ids it has seen,
and sketches of several days merge into that of all of them. So a month or a
rolling window is counted from the sketches of its days, and no order is read
again. Small sets are kept as lists of hashes and counted almost exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's registers: standard errors of 0.8% and 0.3%. Many sellers can tie where
#: their concentration is read off, so orders are counted more closely.
PROVIDER_REGISTERS, ORDER_REGISTERS = 14, 17
#: Days of the windows, the longest last.
WINDOWS = (7, 28)
#: Stands for all seller states together.
EVERYWHERE = "ALL"


def _ids(column: str, registers: int) -> Column:
    # Sketches pass over empty strings, which are ids like any other here; their hashes count.
    return F.hll_sketch_agg(F.when(F.col(column).isNotNull(), F.xxhash64(column)), F.lit(registers)).alias("sketch")


def daily_provider_sketches(b2c_facts: DataFrame) -> DataFrame:
    """(order_date, seller_state_code, sketch): the providers with a fact row that day."""
    return b2c_facts.where("provider_key IS NOT NULL").groupBy("order_date", "seller_state_code").agg(_ids("provider_key", PROVIDER_REGISTERS))


def daily_order_sketches(b2c_facts: DataFrame) -> DataFrame:
    """(order_date, provider_key, sketch): each provider's orders that day."""
    return b2c_facts.groupBy("order_date", "provider_key").agg(_ids("network_order_id", ORDER_REGISTERS))


def rolling_active_providers(daily: DataFrame) -> DataFrame:
    """Providers active in the 7 and 28 days that end with each calendar day, per seller state and for all.

    Every day between the first and the last one counts, days without orders
    included; a state without any provider in the longest window has no row.
    """
    everywhere = daily.groupBy("order_date").agg(F.hll_union_agg("sketch").alias("sketch")).select("order_date", F.lit(EVERYWHERE).alias("seller_state_code"), "sketch")
    last = daily.agg(F.max("order_date")).first()[0]
    ends = F.sequence("order_date", F.least(F.date_add("order_date", WINDOWS[-1] - 1), F.lit(last).cast("date")))
    reached = daily.unionByName(everywhere).withColumn("end", F.explode(ends)).withColumn("age", F.datediff("end", "order_date"))
    active = [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("sketch")))), F.lit(0)).cast("bigint").alias(f"active_{n}d") for n in WINDOWS]
    return reached.groupBy(F.col("end").alias("order_date"), "seller_state_code").agg(*active)
