"""Explicit schemas of the raw feeds and the pincode sheet.

Feeds are read with these schemas, never inferred, so a new column upstream or
a type drift shows up as an error at the source instead of deep in a mart.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, _S, True) for n in names]


PINCODE_AREAS = T.StructType(_strings("pincode", "district_name", "state_name", "state_code"))

B2C_ORDER_LINES = T.StructType(
    _strings(
        "network_order_id",
        "network_transaction_id",
        "fulfillment_id",
        "item_fulfillment_id",
        "item_id",
        "seller_np",
        "provider_id",
        "seller_pincode",
        "seller_city",
        "domain",
        "order_status",
        "fulfillment_status",
        "sub_category",
        "category",
        "qty",
        "delivery_pincode",
        "delivery_city",
        "created_at",
        "cancellation_code",
        "cancelled_at",
    )
)

B2B_ORDER_LINES = T.StructType(
    _strings(
        "network_order_id",
        "seller_np",
        "provider_id",
        "qty",
        "domain",
        "order_status",
        "delivery_pincode",
        "created_at",
    )
)

VOUCHER_ORDER_LINES = T.StructType(
    _strings(
        "network_order_id",
        "seller_np",
        "provider_id",
        "qty",
        "domain",
        "order_status",
        "delivery_pincode",
    )
    + [T.StructField("created_date", T.DateType(), True)]
)

SHIPMENT_UPDATES = T.StructType(
    _strings(
        "order_id",
        "transaction_id",
        "bap_id",
        "bpp_id",
        "provider_id",
        "item_id",
        "fulfillment_status",
        "domain",
    )
    + [T.StructField("order_created_at", T.TimestampNTZType(), True)]
    + _strings(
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
    )
)

CATALOGUE_LISTINGS = T.StructType(
    [T.StructField("listing_date", T.DateType(), True)]
    + _strings("seller_app", "provider_id", "category", "sub_category", "pin_code")
)

FEED_ARRIVALS = T.StructType([T.StructField("landed_at", T.TimestampNTZType(), True), *_strings("feed", "record_id", "order_time")])

RAW_TABLES: dict[str, T.StructType] = {
    "pincode_areas": PINCODE_AREAS,
    "b2c_order_lines": B2C_ORDER_LINES,
    "b2b_order_lines": B2B_ORDER_LINES,
    "voucher_order_lines": VOUCHER_ORDER_LINES,
    "shipment_updates": SHIPMENT_UPDATES,
    "catalogue_listings": CATALOGUE_LISTINGS,
    "feed_arrivals": FEED_ARRIVALS,
}

# Raw feed table of each order feed name used throughout the reports.
FEED_TABLES = {
    "b2c": "b2c_order_lines",
    "b2b": "b2b_order_lines",
    "voucher": "voucher_order_lines",
    "logistics": "shipment_updates",
}

GEO_DELIVERY = ("delivery_district", "delivery_state", "delivery_state_code")
GEO_SELLER = ("seller_district", "seller_state", "seller_state_code")
GEO_SIX = GEO_DELIVERY + GEO_SELLER
# A lane keys on district names and state codes; state names ride along.
LANE = ("delivery_district", "delivery_state_code", "seller_district", "seller_state_code")

_DELIVERY = "delivery_district string, delivery_state string, delivery_state_code string"
_SELLER = "seller_district string, seller_state string, seller_state_code string"

#: Columns of the written facts.
FACTS = {
    "b2c_order_facts": "order_date date, network_order_id string, sub_category string, seller_np string, total_items double, domain string, provider_key string, "
    f"order_status string, seller_pincode string, delivery_pincode string, consolidated_categories string, multi_category_flag int, {_DELIVERY}, {_SELLER}",
    "b2b_order_facts": "order_date date, network_order_id string, seller_np string, total_items double, domain string, provider_key string, order_status string, "
    f"delivery_pincode string, {_DELIVERY}",
    "voucher_order_facts": f"order_date date, network_order_id string, total_items double, domain string, provider_key string, order_status string, delivery_pincode string, {_DELIVERY}",
    "logistics_facts": "order_date date, bap_id string, bpp_id string, provider_id string, order_id string, transaction_id string, item_id string, fulfillment_status string, "
    "domain string, f_agent_assigned_at_date timestamp_ntz, latest_order_status string, network_retail_order_id string, shipment_type string, pick_up_pincode string, "
    "delivery_pincode string, network_retail_order_category string, on_confirm_sync_response string, on_confirm_error_code string, on_confirm_error_message string, "
    f"{_DELIVERY}, {_SELLER}",
}
