"""Fact tables: raw order lines collapsed to orders, and cleaned shipments.

Each builder takes raw rows that already carry ``order_date`` (see
:func:`ordermesh.sources.feeds.read_feed`) and returns the fact with its
geography attached. Every collapse keys on the order day and the order id, so
the one shuffle spreads evenly even when a single provider, seller app or
lane holds a large share of the lines. Lines without an order id are one group
per day (retail: per day and sub-category).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.config import DEFAULT, EtlConfig
from ordermesh.functions import clean as C
from ordermesh.operators.geo import PincodeLookup

B2C_COLUMNS = (
    "order_date",
    "network_order_id",
    "sub_category",
    "seller_np",
    "total_items",
    "domain",
    "provider_key",
    "order_status",
    "seller_pincode",
    "delivery_pincode",
    "consolidated_categories",
    "multi_category_flag",
    "delivery_district",
    "delivery_state",
    "delivery_state_code",
    "seller_district",
    "seller_state",
    "seller_state_code",
)

B2B_COLUMNS = (
    "order_date",
    "network_order_id",
    "seller_np",
    "total_items",
    "domain",
    "provider_key",
    "order_status",
    "delivery_pincode",
    "delivery_district",
    "delivery_state",
    "delivery_state_code",
)

VOUCHER_COLUMNS = tuple(c for c in B2B_COLUMNS if c != "seller_np")

LOGISTICS_COLUMNS = (
    "order_date",
    "bap_id",
    "bpp_id",
    "provider_id",
    "order_id",
    "transaction_id",
    "item_id",
    "fulfillment_status",
    "domain",
    "f_agent_assigned_at_date",
    "latest_order_status",
    "network_retail_order_id",
    "shipment_type",
    "pick_up_pincode",
    "delivery_pincode",
    "network_retail_order_category",
    "on_confirm_sync_response",
    "on_confirm_error_code",
    "on_confirm_error_message",
    "delivery_district",
    "delivery_state",
    "delivery_state_code",
    "seller_district",
    "seller_state",
    "seller_state_code",
)


def kept_order_lines(lines: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Order lines with a seller app that is present and not excluded."""
    return lines.where(C.not_excluded_seller("seller_np", cfg.excluded_sellers))


def _order_aggregates(cfg: EtlConfig, code: str, tag: str) -> list:
    return [
        F.coalesce(F.sum(C.rounded_qty("qty")), F.lit(0)).cast("double").alias("total_items"),
        F.max(C.tag_domain("domain", code, tag, cfg.other_domain_tag)).alias("domain"),
        F.max(C.order_provider_key("seller_np", "provider_id")).alias("provider_key"),
        F.max(C.default_status("order_status", cfg.default_order_status)).alias("order_status"),
        F.max(C.null_masked_pincode("delivery_pincode")).alias("_delivery_pin"),
    ]


def b2c_order_aggregates(cfg: EtlConfig = DEFAULT, categories: Column | None = None) -> list:
    """The per-(day, order, sub-category) aggregates of retail lines, all mergeable map-side.

    ``categories`` gives the distinct categories of a group, by default as a set.
    """
    return [
        F.max("seller_np").alias("seller_np"),
        *_order_aggregates(cfg, cfg.b2c_domain_code, cfg.b2c_domain_tag),
        F.max(C.null_masked_pincode("seller_pincode")).alias("_seller_pin"),
        (F.collect_set("category") if categories is None else categories).alias("_cats"),
        F.max(F.col("category").isNull()).alias("_has_null_cat"),
    ]


B2C_KEY = ("order_date", "network_order_id", "sub_category")


def _outer_categories() -> Column:
    """The first and last category of a group: all of them, or two if there are more, which is all a label needs."""
    return F.array_distinct(F.array_compact(F.array(F.min("category"), F.max("category"))))


def finish_b2c_facts(grouped: DataFrame, lookup: PincodeLookup) -> DataFrame:
    """Category label and flag, stripped pincodes and geography of grouped retail lines."""
    cats = F.when(F.col("_has_null_cat"), F.array_union("_cats", F.array(F.lit("Missing")))).otherwise(F.col("_cats"))
    joined_label = F.array_join(F.array_sort(cats), ",")
    multi = F.size("_cats") > 1
    unkeyed = F.col("network_order_id").isNull() | F.col("sub_category").isNull()
    facts = (
        grouped.withColumn("multi_category_flag", F.when(~unkeyed & multi, 1).otherwise(0).cast("int"))
        .withColumn(
            "consolidated_categories",
            F.when(unkeyed, F.lit("Missing")).when(multi, F.lit("Multi Category")).otherwise(joined_label),
        )
        .withColumn("delivery_pincode", C.strip_ws("_delivery_pin"))
        .withColumn("seller_pincode", C.strip_ws("_seller_pin"))
    )
    facts = lookup.attach(facts, "delivery_pincode", "delivery")
    facts = lookup.attach(facts, "seller_pincode", "seller")
    return facts.select(*B2C_COLUMNS)


def b2c_order_facts(lines: DataFrame, lookup: PincodeLookup, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """One row per (order day, order, sub-category) of retail lines, with both geographies.

    Every per-line value is cleaned first and then reduced with an independent
    code-point maximum, so one row can mix values of different lines. The
    category label lists the distinct categories (NULL read as ``Missing``)
    sorted and comma-joined; more than one distinct non-NULL category makes the
    label ``Multi Category`` and sets the flag. A NULL order id or
    sub-category gives ``Missing`` and flag 0.

    Most orders have one line per sub-category, so combining lines before the
    shuffle saves nothing: they are shuffled first, then sorted and reduced once.
    """
    spread = kept_order_lines(lines, cfg).repartition(*B2C_KEY)
    grouped = spread.groupBy(*B2C_KEY).agg(*b2c_order_aggregates(cfg, _outer_categories()))
    return finish_b2c_facts(grouped, lookup)


def b2b_order_facts(lines: DataFrame, lookup: PincodeLookup, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """One row per (order day, order) of business-to-business lines, with delivery geography."""
    kept = kept_order_lines(lines, cfg)
    grouped = kept.groupBy("order_date", "network_order_id").agg(
        F.max("seller_np").alias("seller_np"),
        *_order_aggregates(cfg, cfg.b2b_domain_code, cfg.b2b_domain_tag),
    )
    facts = grouped.withColumn("delivery_pincode", C.strip_ws("_delivery_pin"))
    facts = lookup.attach(facts, "delivery_pincode", "delivery")
    return facts.select(*B2B_COLUMNS)


def voucher_order_facts(lines: DataFrame, lookup: PincodeLookup, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """One row per (order day, order) of gift-voucher lines, with delivery geography."""
    kept = kept_order_lines(lines, cfg)
    grouped = kept.groupBy("order_date", "network_order_id").agg(
        *_order_aggregates(cfg, cfg.voucher_domain_code, cfg.voucher_domain_tag),
    )
    facts = grouped.withColumn("delivery_pincode", C.strip_ws("_delivery_pin"))
    facts = lookup.attach(facts, "delivery_pincode", "delivery")
    return facts.select(*VOUCHER_COLUMNS)


# ---------------------------------------------------------------- logistics


def shipment_rejection(cfg: EtlConfig = DEFAULT):
    """Ordered (reason, failing-condition) pairs of the logistics row filter.

    Conditions are evaluated on raw rows carrying ``order_date``; a row is
    kept when none holds. The last rule reads derived columns, so it is applied
    to :func:`clean_shipments` output.
    """
    return [
        (
            "missing_field",
            F.col("bap_id").isNull() | F.col("bpp_id").isNull() | F.col("order_created_at").isNull(),
        ),
        (
            "test_traffic",
            C.any_contains_lower("bpp_id", cfg.test_carrier_markers)
            | C.any_contains_lower("bap_id", cfg.test_buyer_markers),
        ),
        ("before_start", F.col("order_date") < F.lit(cfg.start_date)),
        (
            "rejected_confirm",
            F.coalesce(F.col("on_confirm_error_code").isin(list(cfg.rejected_error_codes)), F.lit(False))
            | F.coalesce(F.col("on_confirm_sync_response").isin(list(cfg.rejected_sync_responses)), F.lit(False)),
        ),
    ]


def p2p_cancelled_unassigned(cfg: EtlConfig = DEFAULT):
    """Cancelled point-to-point shipments never assigned an agent, from the cut-off day on.

    A NULL anywhere in the test keeps the row.
    """
    return F.coalesce(
        (F.col("shipment_type") == "P2P")
        & (F.col("latest_order_status") == "Cancelled")
        & F.col("f_agent_assigned_at_date").isNull()
        & (F.col("order_date") >= F.lit(cfg.p2p_unassigned_cutoff)),
        F.lit(False),
    )


def derive_shipment_columns(rows: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Status, type, category, pincode and agent-time columns of a shipment, cleaned."""
    return (
        rows.withColumn("latest_order_status", C.shipment_status("latest_order_status"))
        .withColumn(
            "shipment_type",
            F.when(F.col("bpp_id") == cfg.p2p_carrier, F.lit("P2P")).otherwise(F.col("shipment_type")),
        )
        .withColumn("network_retail_order_category", C.undefined_if_blank("network_retail_order_category"))
        .withColumn("pick_up_pincode", C.numeric_pincode("pick_up_pincode"))
        .withColumn("delivery_pincode", C.numeric_pincode("delivery_pincode"))
        .withColumn("f_agent_assigned_at_date", C.parse_iso_seconds("f_agent_assigned_at_date"))
    )


def clean_shipments(rows: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Shipments that pass every filter, with derived columns, repeats not yet removed."""
    keep = F.lit(True)
    for _, failing in shipment_rejection(cfg):
        keep = keep & ~failing
    derived = derive_shipment_columns(rows.where(keep), cfg)
    return derived.where(~p2p_cancelled_unassigned(cfg))


def logistics_facts(rows: DataFrame, lookup: PincodeLookup, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Distinct cleaned shipments with delivery and pick-up (seller) geography.

    Repeats are removed on the output columns, before the lookup: geography is
    a function of the pincodes, so the result is the same and the shuffle is
    narrower.
    """
    base_cols = [c for c in LOGISTICS_COLUMNS if not c.startswith(("delivery_d", "delivery_s", "seller_"))]
    distinct = clean_shipments(rows, cfg).select(*base_cols).distinct()
    facts = lookup.attach(distinct, "delivery_pincode", "delivery")
    facts = lookup.attach(facts, "pick_up_pincode", "seller")
    return facts.select(*LOGISTICS_COLUMNS)


def seller_catalogue(listings: DataFrame, lookup: PincodeLookup) -> DataFrame:
    """The seller table: one row per kept listing, with its seller geography.

    Listings are taken as they are (no trimming, no de-duplication); the
    pincode is matched verbatim.
    """
    keyed = listings.select(
        C.catalogue_provider_key("seller_app", "provider_id").alias("provider_key"),
        F.col("listing_date").alias("order_date"),
        "category",
        "sub_category",
        "pin_code",
    )
    joined = lookup.attach(keyed, "pin_code", "seller")
    return joined.select(
        "provider_key", "order_date", "category", "sub_category", "seller_district", "seller_state", "seller_state_code"
    )


def distinct_timed_shipments(rows: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Cleaned shipments with their creation time, repeats removed (the fact keeps only the day)."""
    base_cols = [c for c in LOGISTICS_COLUMNS if not c.startswith(("delivery_d", "delivery_s", "seller_"))]
    return clean_shipments(rows, cfg).select(*base_cols, "order_created_at").distinct()
