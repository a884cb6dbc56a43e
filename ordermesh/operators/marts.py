"""Daily and monthly marts built from the fact tables.

A *lane* is (delivery district, delivery state code, seller district, seller
state code); state names are carried by their code-point maximum. The marts
look alike but count differently, each as the dashboard defines it:

* ``district_orders`` collapses fact rows to orders within a lane first, then
  counts order rows with an id, sums each order's distinct pincodes;
* ``category_orders`` collapses to orders, aggregates per full geography, then
  sums per lane, counting *distinct* orders and pincodes;
* ``subcategory_orders`` is one aggregation over fact rows;
* the logistics marts count shipments (or linked retail orders) the same way.

Every multi-step mart first brings the rows of a day and lane together, so that
all its steps follow one shuffle. A task holds single lanes of single days, and
sorts on disk what does not fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.functions.clean import hundredths_share
from ordermesh.schemas import GEO_DELIVERY, GEO_SIX, LANE

LOCALITY_COLUMNS = ("intrastate_orders", "interstate_orders", "intradistrict_orders", "interdistrict_orders")


def _locality_counts(districts: bool = True) -> list[Column]:
    """Counts of rows whose state (district) names are equal, or both present and different.

    A NULL name counts in neither, since both comparisons are NULL then.
    """
    out = [
        F.count_if(F.col("delivery_state") == F.col("seller_state")).alias("intrastate_orders"),
        F.count_if(F.col("delivery_state") != F.col("seller_state")).alias("interstate_orders"),
        F.count_if(F.col("delivery_district") == F.col("seller_district")).alias("intradistrict_orders"),
    ]
    if districts:
        out.append(F.count_if(F.col("delivery_district") != F.col("seller_district")).alias("interdistrict_orders"))
    return out


def _state_names() -> list[Column]:
    return [F.max("delivery_state").alias("delivery_state"), F.max("seller_state").alias("seller_state")]


def _shares(total: str, zero: str) -> list[Column]:
    """Intrastate and intradistrict shares of ``total``; ``zero`` says what a zero total gives.

    ``"zero"`` gives 0, ``"null"`` gives NULL, ``"one"`` divides by 1 instead.
    """
    den = F.col(total)
    if zero == "one":
        den = F.when(den == 0, F.lit(1)).otherwise(den)
    out = []
    for name in ("intrastate_orders", "intradistrict_orders"):
        share = hundredths_share(F.col(name), den)
        if zero == "zero":
            share = F.coalesce(share, F.lit(0.0))
        out.append(share.alias(f"{name}_percentage"))
    return out


LANE_OUTPUT = (
    "delivery_district",
    "delivery_state",
    "delivery_state_code",
    "seller_district",
    "seller_state",
    "seller_state_code",
)


def _by_lane(facts: DataFrame) -> DataFrame:
    """``facts`` shuffled by day and lane, which every step of a mart groups by."""
    return facts.repartition("order_date", *LANE)


def _distinct_pincodes(c: str) -> Column:
    """Distinct non-NULL pincodes of one order, a handful at most, as a set merged map-side."""
    return F.size(F.collect_set(c))


def district_orders(b2c_facts: DataFrame) -> DataFrame:
    """Daily retail orders per district lane, with pincodes, items and locality counts."""
    per_order = _by_lane(b2c_facts).groupBy("order_date", *GEO_SIX, "network_order_id").agg(
        _distinct_pincodes("delivery_pincode").alias("pincodes"),
        F.sum("total_items").alias("items"),
    )
    per_lane = per_order.groupBy("order_date", *LANE).agg(
        *_state_names(),
        F.count("network_order_id").alias("total_orders_delivered"),
        F.sum("pincodes").cast("long").alias("pincode_count"),
        F.sum("items").alias("total_items"),
        *_locality_counts(),
    )
    return per_lane.select(
        "order_date",
        *LANE_OUTPUT,
        "total_orders_delivered",
        "pincode_count",
        "total_items",
        *LOCALITY_COLUMNS,
        *_shares("total_orders_delivered", "zero"),
    )


def category_orders(b2c_facts: DataFrame) -> DataFrame:
    """Daily retail orders per category label and lane, by distinct orders and pincodes."""
    facts = _by_lane(b2c_facts).withColumn("category", F.col("consolidated_categories"))
    per_order = facts.groupBy("order_date", "category", *GEO_SIX, "network_order_id").agg(
        F.max("delivery_pincode").alias("pincode"),
        F.sum("total_items").alias("items"),
    )
    # An order is one row here, and a pincode of the lane one row after this, so both are plain counts.
    per_pincode = per_order.groupBy("order_date", "category", *GEO_SIX, "pincode").agg(
        F.count("network_order_id").alias("orders"),
        F.sum("items").alias("items"),
        *_locality_counts(districts=False),
    )
    per_lane = per_pincode.groupBy("order_date", "category", *LANE).agg(
        *_state_names(),
        F.sum("orders").cast("long").alias("total_orders_delivered"),
        F.count("pincode").alias("pincode_count"),
        F.sum("items").alias("total_items"),
        F.sum("intrastate_orders").cast("long").alias("intrastate_orders"),
        F.sum("interstate_orders").cast("long").alias("interstate_orders"),
        F.sum("intradistrict_orders").cast("long").alias("intradistrict_orders"),
    )
    return per_lane.select(
        "order_date",
        "category",
        *LANE_OUTPUT,
        "total_orders_delivered",
        "pincode_count",
        "total_items",
        "intrastate_orders",
        "interstate_orders",
        "intradistrict_orders",
        F.lit(None).cast("long").alias("interdistrict_orders"),
        *_shares("total_orders_delivered", "null"),
    )


def subcategory_orders(b2c_facts: DataFrame) -> DataFrame:
    """Daily retail orders per category label, sub-category and lane, counted over fact rows."""
    facts = b2c_facts.withColumn("category", F.col("consolidated_categories"))
    group = ("order_date", "category", "sub_category", *LANE)
    # A fact row is one order of its day and sub-category, so orders are counted as rows.
    per_pincode = facts.groupBy(*group, "delivery_pincode").agg(
        *_state_names(), F.count("network_order_id").alias("orders"), F.sum("total_items").alias("items"), *_locality_counts()
    )
    agg = per_pincode.groupBy(*group).agg(
        *_state_names(),
        F.sum("orders").cast("long").alias("total_orders_delivered"),
        F.count("delivery_pincode").alias("pincode_count"),
        F.sum("items").alias("total_items"),
        *[F.sum(c).cast("long").alias(c) for c in LOCALITY_COLUMNS],
    )
    return agg.select(
        "order_date",
        "category",
        "sub_category",
        *LANE_OUTPUT,
        "total_orders_delivered",
        "pincode_count",
        "total_items",
        *LOCALITY_COLUMNS,
        *_shares("total_orders_delivered", "zero"),
    )


def delivery_district_orders(facts: DataFrame) -> DataFrame:
    """Daily orders (fact rows with an id) and items per delivery district; for the B2B and voucher facts."""
    return facts.groupBy("order_date", *GEO_DELIVERY).agg(
        F.count("network_order_id").alias("total_orders_delivered"),
        F.sum("total_items").alias("total_items"),
    )


b2b_district_orders = delivery_district_orders
voucher_district_orders = delivery_district_orders


def shipment_key() -> Column:
    """Order id, transaction id, buyer app, carrier and day concatenated, NULL parts skipped."""
    return F.concat_ws(
        "", "order_id", "transaction_id", "bap_id", "bpp_id", F.date_format("order_date", "yyyy-MM-dd")
    )


def logistics_district_orders(logistics_facts: DataFrame) -> DataFrame:
    """Daily shipments per pick-up-to-delivery lane, with pincodes and locality counts."""
    per_shipment = (
        _by_lane(logistics_facts)
        .withColumn("shipment", shipment_key())
        .groupBy("order_date", *GEO_SIX, "shipment")
        .agg(_distinct_pincodes("delivery_pincode").alias("pincodes"))
    )
    per_lane = per_shipment.groupBy("order_date", *LANE).agg(
        *_state_names(),
        F.count_distinct("shipment").alias("total_orders_delivered"),
        F.sum("pincodes").cast("long").alias("pincode_count"),
        *_locality_counts(districts=False),
    )
    return per_lane.select(
        "order_date",
        *LANE_OUTPUT,
        "total_orders_delivered",
        "pincode_count",
        "intrastate_orders",
        "interstate_orders",
        "intradistrict_orders",
        *_shares("total_orders_delivered", "one"),
    )


def logistics_category_orders(logistics_facts: DataFrame) -> DataFrame:
    """Daily shipped retail orders per retail category and lane, with distinct items and pincodes."""
    facts = _by_lane(logistics_facts).withColumn("category", F.col("network_retail_order_category"))
    per_order = facts.groupBy("order_date", "category", *GEO_SIX, "network_retail_order_id").agg(
        F.max("delivery_pincode").alias("pincode"),
        F.count_distinct("item_id").alias("items"),
    )
    # An order is one row here, and a pincode of the lane one row after this, so both are plain counts.
    per_pincode = per_order.groupBy("order_date", "category", *GEO_SIX, "pincode").agg(
        F.count("network_retail_order_id").alias("orders"),
        F.sum("items").alias("items"),
        *_locality_counts(districts=False),
    )
    per_lane = per_pincode.groupBy("order_date", "category", *LANE).agg(
        *_state_names(),
        F.sum("orders").cast("long").alias("total_orders_delivered"),
        F.count("pincode").alias("pincode_count"),
        F.sum("items").cast("long").alias("total_items"),
        F.sum("intrastate_orders").cast("long").alias("intrastate_orders"),
        F.sum("interstate_orders").cast("long").alias("interstate_orders"),
        F.sum("intradistrict_orders").cast("long").alias("intradistrict_orders"),
    )
    return per_lane.select(
        "order_date",
        "category",
        *LANE_OUTPUT,
        "total_orders_delivered",
        "pincode_count",
        "total_items",
        "intrastate_orders",
        "interstate_orders",
        "intradistrict_orders",
        *_shares("total_orders_delivered", "one"),
    )


# ------------------------------------------------------------------ monthly


def _month_parts(df: DataFrame) -> DataFrame:
    return df.withColumn("order_month", F.month("order_date")).withColumn("order_year", F.year("order_date"))


MONTHLY_COLUMNS = (
    "domain_name",
    "sub_domain",
    "order_month",
    "order_year",
    *LANE_OUTPUT,
    "total_orders_delivered",
    "intrastate_orders",
    "intradistrict_orders",
)


def monthly_district_orders(
    district: DataFrame, b2b_district: DataFrame, voucher_district: DataFrame, logistics_district: DataFrame
) -> DataFrame:
    """Monthly orders and locality counts per lane for the four feeds, tagged by domain.

    The daily marts are already small, so each part is a cheap re-aggregation;
    the tags keep the parts apart, so no de-duplication is needed.
    """

    def with_lanes(df: DataFrame, domain: str, sub: str) -> DataFrame:
        return (
            _month_parts(df)
            .groupBy("order_month", "order_year", *LANE_OUTPUT)
            .agg(
                F.sum("total_orders_delivered").cast("long").alias("total_orders_delivered"),
                F.sum("intrastate_orders").cast("long").alias("intrastate_orders"),
                F.sum("intradistrict_orders").cast("long").alias("intradistrict_orders"),
            )
            .select(F.lit(domain).alias("domain_name"), F.lit(sub).alias("sub_domain"), "*")
            .select(*MONTHLY_COLUMNS)
        )

    def delivery_only(df: DataFrame, domain: str, sub: str) -> DataFrame:
        return (
            _month_parts(df)
            .groupBy("order_month", "order_year", *GEO_DELIVERY)
            .agg(F.sum("total_orders_delivered").cast("long").alias("total_orders_delivered"))
            .select(
                F.lit(domain).alias("domain_name"),
                F.lit(sub).alias("sub_domain"),
                "order_month",
                "order_year",
                *GEO_DELIVERY,
                F.lit("Missing").alias("seller_district"),
                F.lit("Missing").alias("seller_state"),
                F.lit("Missing").alias("seller_state_code"),
                "total_orders_delivered",
                F.lit(0).cast("long").alias("intrastate_orders"),
                F.lit(0).cast("long").alias("intradistrict_orders"),
            )
        )

    return (
        with_lanes(district, "Retail", "B2C")
        .unionByName(with_lanes(logistics_district, "Logistics", "Logistics_Detail"))
        .unionByName(delivery_only(b2b_district, "Retail", "B2B"))
        .unionByName(delivery_only(voucher_district, "Retail", "Voucher"))
    )


def subcategory_penetration(category: DataFrame, subcategory: DataFrame) -> DataFrame:
    """Orders per category, sub-category and delivery district, plus an ``ALL`` row from the category mart.

    ``ALL`` is not the sum of the sub-category rows: an order with two
    sub-categories on one lane counts once there and once under each.
    """
    keys = ("order_date", "category", *GEO_DELIVERY)
    all_rows = (
        category.groupBy(*keys)
        .agg(F.sum("total_orders_delivered").cast("long").alias("total_orders_delivered"))
        .select("order_date", "category", F.lit("ALL").alias("sub_category"), *GEO_DELIVERY, "total_orders_delivered")
    )
    sub_rows = subcategory.groupBy("order_date", "category", "sub_category", *GEO_DELIVERY).agg(
        F.sum("total_orders_delivered").cast("long").alias("total_orders_delivered")
    )
    return all_rows.unionByName(sub_rows).distinct()


def _json_string(c: Column) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), '"', '\\\\"')
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def summary_feed(monthly: DataFrame) -> DataFrame:
    """Monthly transactions per domain, each with its landing-page record ``[T, "D", "P", T]``."""
    sums = monthly.groupBy("domain_name", "order_year", "order_month").agg(
        F.sum("total_orders_delivered").cast("long").alias("transactions")
    )
    period = F.date_format(F.make_date("order_year", "order_month", F.lit(1)), "yyyy-MM-dd")
    with_period = sums.withColumn("period", period)
    t = F.col("transactions").cast("string")
    record = F.concat(
        F.lit("["), t, F.lit(", "), _json_string(F.col("domain_name")), F.lit(", "), _json_string(F.col("period")),
        F.lit(", "), t, F.lit("]"),
    )
    return with_period.select("domain_name", "period", "transactions", record.alias("record"))
