"""Views for the dashboard built on the daily marts and the retail facts.

They re-aggregate the (already small) daily marts where possible, so they add
one small shuffle each on top of the mart they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.functions.clean import hundredths_share
from ordermesh.operators.marts import LANE_OUTPUT, LOCALITY_COLUMNS
from ordermesh.schemas import LANE


def state_daily_orders(district: DataFrame) -> DataFrame:
    """Daily retail orders between seller states and delivery states."""
    agg = district.groupBy("order_date", "delivery_state_code", "seller_state_code").agg(
        F.max("delivery_state").alias("delivery_state"),
        F.max("seller_state").alias("seller_state"),
        F.sum("total_orders_delivered").cast("long").alias("total_orders_delivered"),
        F.sum("total_items").alias("total_items"),
        F.sum("intrastate_orders").cast("long").alias("intrastate_orders"),
        F.sum("interstate_orders").cast("long").alias("interstate_orders"),
    )
    return agg.select(
        "order_date",
        "delivery_state_code",
        "delivery_state",
        "seller_state_code",
        "seller_state",
        "total_orders_delivered",
        "total_items",
        "intrastate_orders",
        "interstate_orders",
    )


def weekly_district_orders(district: DataFrame) -> DataFrame:
    """Weekly (Monday to Sunday) retail orders per lane, shares recomputed from the weekly sums."""
    weekly = (
        district.withColumn("week_start", F.trunc("order_date", "week"))
        .groupBy("week_start", *LANE)
        .agg(
            F.max("delivery_state").alias("delivery_state"),
            F.max("seller_state").alias("seller_state"),
            F.sum("total_orders_delivered").cast("long").alias("total_orders_delivered"),
            F.sum("pincode_count").cast("long").alias("pincode_count"),
            F.sum("total_items").alias("total_items"),
            *[F.sum(c).cast("long").alias(c) for c in LOCALITY_COLUMNS],
        )
    )
    return weekly.select(
        "week_start",
        *LANE_OUTPUT,
        "total_orders_delivered",
        "pincode_count",
        "total_items",
        *LOCALITY_COLUMNS,
        *[
            F.coalesce(hundredths_share(c, "total_orders_delivered"), F.lit(0.0)).alias(f"{c}_percentage")
            for c in ("intrastate_orders", "intradistrict_orders")
        ],
    )


def _year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("order_year", F.year("order_date")).withColumn("order_month", F.month("order_date"))


def lane_flow_monthly(district: DataFrame) -> DataFrame:
    """Monthly origin-destination matrix of retail orders between states, with each cell's share of the month.

    The month total comes from a window over the month's cells, at most the
    square of the number of states per month.
    """
    cells = (
        _year_month(district)
        .groupBy("order_year", "order_month", "seller_state_code", "delivery_state_code")
        .agg(F.sum("total_orders_delivered").cast("long").alias("orders"))
    )
    month_total = F.sum("orders").over(Window.partitionBy("order_year", "order_month"))
    return cells.withColumn("month_share", F.coalesce(hundredths_share(F.col("orders"), month_total), F.lit(0.0)))


def category_share_by_state(category: DataFrame) -> DataFrame:
    """Monthly mix of retail orders across category labels within each delivery state."""
    cells = (
        _year_month(category)
        .groupBy("order_year", "order_month", "delivery_state_code", "category")
        .agg(F.sum("total_orders_delivered").cast("long").alias("orders"))
    )
    state_total = F.sum("orders").over(Window.partitionBy("order_year", "order_month", "delivery_state_code"))
    return cells.withColumn("state_share", F.coalesce(hundredths_share(F.col("orders"), state_total), F.lit(0.0)))


def cancellation_rate_by_category(b2c_facts: DataFrame) -> DataFrame:
    """Monthly share of retail fact rows that ended ``Cancelled``, per category label."""
    agg = (
        _year_month(b2c_facts.withColumn("category", F.col("consolidated_categories")))
        .groupBy("order_year", "order_month", "category")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_if(F.col("order_status") == "Cancelled").alias("cancelled_rows"),
        )
    )
    return agg.withColumn("cancelled_share", hundredths_share("cancelled_rows", "fact_rows"))


def new_providers_monthly(b2c_facts: DataFrame) -> DataFrame:
    """Monthly counts of active, newly transacting and returning retail providers.

    Provider months are reduced to distinct pairs first; a provider's first
    month is a window minimum over its own months (one row per month it was
    active), so no provider's history is ever gathered in one place.
    """
    months = (
        b2c_facts.where(F.col("provider_key").isNotNull())
        .select("provider_key", F.trunc("order_date", "month").alias("month_start"))
        .distinct()
    )
    first = F.min("month_start").over(Window.partitionBy("provider_key"))
    flagged = months.withColumn("_new", F.col("month_start") == first)
    agg = flagged.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active_providers"), F.count_if("_new").alias("new_providers")
    )
    return agg.withColumn("returning_providers", F.col("active_providers") - F.col("new_providers"))


def provider_churn_monthly(b2c_facts: DataFrame) -> DataFrame:
    """Per month: active retail providers, those retained from the previous month, and those lost since.

    A provider is lost in a month when it was active the month before and is
    not active in it. Provider months are reduced to distinct pairs; the next
    active month of each comes from a window over that provider's own months.
    Months are those holding facts, the first one with nothing retained or lost.
    """
    months = (
        b2c_facts.where(F.col("provider_key").isNotNull())
        .select("provider_key", F.trunc("order_date", "month").alias("month_start"))
        .distinct()
    )
    following = F.lead("month_start").over(Window.partitionBy("provider_key").orderBy("month_start"))
    moves = months.select(
        F.add_months("month_start", 1).alias("month_start"),
        F.coalesce(following == F.add_months("month_start", 1), F.lit(False)).alias("_kept"),
    )
    transitions = moves.groupBy("month_start").agg(
        F.count_if("_kept").alias("retained_providers"), F.count_if(~F.col("_kept")).alias("churned_providers")
    )
    active = months.groupBy("month_start").agg(F.count(F.lit(1)).alias("active_providers"))
    joined = active.join(transitions, "month_start", "left")
    return joined.select(
        "month_start",
        "active_providers",
        F.coalesce("retained_providers", F.lit(0)).cast("long").alias("retained_providers"),
        F.coalesce("churned_providers", F.lit(0)).cast("long").alias("churned_providers"),
    )
