"""Dimensions and provider rosters: distinct projections of facts and the pincode sheet.

Spark plans each ``distinct`` as a hash aggregate with a map-side partial
step, so a value repeated across most rows is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.functions.clean import logistics_provider_key


def dim_dates(facts: DataFrame) -> DataFrame:
    """Distinct order days of a fact table; gaps are not filled."""
    return facts.select("order_date").distinct()


def dim_categories(b2c_facts: DataFrame) -> DataFrame:
    """Distinct (category label, sub-category) pairs, kept exactly as stored."""
    return b2c_facts.select(F.col("consolidated_categories").alias("category"), "sub_category").distinct()


def dim_districts(sheet: DataFrame) -> DataFrame:
    """Distinct (state, district) pairs of the pincode sheet, as delivery geography."""
    return sheet.select(
        F.col("state_name").alias("delivery_state"), F.col("district_name").alias("delivery_district")
    ).distinct()


def transacting_sellers(b2c_facts: DataFrame) -> DataFrame:
    """Distinct providers that took retail orders per day, category pair and seller geography."""
    return b2c_facts.select(
        F.trim("provider_key").alias("provider_key"),
        "order_date",
        F.col("consolidated_categories").alias("category"),
        "sub_category",
        "seller_state_code",
        "seller_state",
        "seller_district",
    ).distinct()


def monthly_roster(providers: DataFrame) -> DataFrame:
    """Distinct (provider, seller geography, month, year) of a daily provider table."""
    return providers.select(
        "provider_key",
        "seller_district",
        "seller_state",
        "seller_state_code",
        F.month("order_date").alias("order_month"),
        F.year("order_date").alias("order_year"),
    ).distinct()


monthly_providers = monthly_roster


def logistics_providers(logistics_facts: DataFrame) -> DataFrame:
    """Distinct (carrier-side provider, day, pick-up geography) of the logistics facts."""
    return (
        logistics_facts.where(F.col("order_date").isNotNull())
        .select(
            logistics_provider_key("provider_id", "bpp_id").alias("provider_key"),
            "order_date",
            "seller_state_code",
            "seller_state",
            "seller_district",
        )
        .distinct()
    )


logistics_monthly_providers = monthly_roster
