"""Parameters of the order ETL.

Every cut-off date, excluded participant and code list lives here, in one frozen
object, so a job can be rerun for another network or another history window
without touching the operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class EtlConfig:
    # First order day kept by every feed.
    start_date: dt.date = dt.date(2023, 11, 1)
    # Seller apps whose lines are test traffic (compared verbatim).
    excluded_sellers: tuple[str, ...] = ("gw-staging.sellerhub.example/api/np",)

    # Trimmed domain code of each order feed, and the tag it gets.
    b2c_domain_code: str = "nic2004:52110"
    b2c_domain_tag: str = "Retail"
    b2b_domain_code: str = "NET:RET10"
    b2b_domain_tag: str = "B2B"
    voucher_domain_code: str = "NET:FIS10"
    voucher_domain_tag: str = "Retail_Voucher"
    other_domain_tag: str = "Others"

    # Order status given to lines whose status is NULL or blank.
    default_order_status: str = "In-progress"

    # Logistics: substrings (lower case) marking test carriers and test buyer apps.
    test_carrier_markers: tuple[str, ...] = ("test", "preprod")
    test_buyer_markers: tuple[str, ...] = ("test", "demoproject")
    # Confirmation errors and responses that reject a shipment.
    rejected_error_codes: tuple[str, ...] = ("65001", "66001")
    rejected_sync_responses: tuple[str, ...] = ("NACK",)
    # Carrier whose shipments are always point-to-point.
    p2p_carrier: str = "lsp.fleetcab.example"
    # From this day on, cancelled point-to-point shipments never assigned an agent are dropped.
    p2p_unassigned_cutoff: dt.date = dt.date(2024, 5, 1)

    # Seller concentration: share of the month's orders the top providers may hold.
    concentration_numerator: int = 4
    concentration_denominator: int = 5

    # Pincode sheets larger than this many rows are joined without a broadcast.
    broadcast_row_limit: int = 2_000_000

    def with_(self, **changes) -> "EtlConfig":
        return replace(self, **changes)


DEFAULT = EtlConfig()


@dataclass(frozen=True)
class Profile:
    """Tables a nightly run publishes."""

    name: str
    marts: tuple[str, ...] = field(default_factory=tuple)


FACT_TABLES = ("b2c_order_facts", "b2b_order_facts", "voucher_order_facts", "logistics_facts")

PROD_MARTS = (
    "district_orders",
    "b2b_district_orders",
    "voucher_district_orders",
    "logistics_district_orders",
    "monthly_district_orders",
    "dim_dates",
    "b2b_dim_dates",
    "dim_districts",
    "logistics_providers",
    "logistics_monthly_providers",
)

STAGE_EXTRA_MARTS = (
    "category_orders",
    "subcategory_orders",
    "logistics_category_orders",
    "dim_categories",
    "district_growth",
    "subcategory_growth",
    "seller_concentration",
)

PROFILES = {
    "prod": Profile("prod", PROD_MARTS),
    "stage": Profile("stage", PROD_MARTS + STAGE_EXTRA_MARTS),
}
