"""Data-quality, coverage and reconciliation reports over the raw feeds and the facts.

All reports are aggregations; none brings rows to the driver. Where a report
compares against the pincode sheet or a set of ids, the smaller side is a
distinct projection, broadcast only after its size is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.config import DEFAULT, EtlConfig
from ordermesh.functions import clean as C
from ordermesh.operators.facts import (
    LOGISTICS_COLUMNS,
    derive_shipment_columns,
    p2p_cancelled_unassigned,
    shipment_rejection,
)
from ordermesh.operators.geo import duplicated_pincodes, sized_broadcast, spread_null_key
from ordermesh.operators.rows import repeat_rows

# ------------------------------------------------------------------ missing-value counters


def _null_or_contains(c: str, marker: str) -> Column:
    return F.col(c).isNull() | F.col(c).contains(marker)


def _cancelled() -> Column:
    return F.col("order_status") == "Cancelled"


QUALITY_COUNTER_NAMES = (
    "null_fulfilment_id",
    "null_net_tran_id",
    "null_qty",
    "null_itm_fulfilment_id",
    "null_del_pc",
    "null_created_date_time",
    "null_domain",
    "null_del_cty",
    "null_cans_code",
    "null_cans_dt_time",
    "null_ord_stats",
    "null_fulfil_status",
    "null_itm_cat",
    "null_cat_cons",
    "null_sell_pincode",
    "null_prov_id",
    "null_itm_id",
    "null_sell_np",
    "null_net_ord_id",
    "null_sell_cty",
)


def quality_rules() -> list[tuple[str, Column]]:
    """(counter, condition) pairs: a line counts when its condition holds."""
    return [
        ("null_fulfilment_id", F.col("fulfillment_id").isNull()),
        ("null_net_tran_id", F.col("network_transaction_id").isNull()),
        ("null_qty", F.col("qty").isNull()),
        ("null_itm_fulfilment_id", F.col("item_fulfillment_id").isNull()),
        ("null_del_pc", _null_or_contains("delivery_pincode", "XXX")),
        ("null_created_date_time", F.col("created_at").isNull()),
        ("null_domain", F.col("domain").isNull()),
        ("null_del_cty", _null_or_contains("delivery_city", "XXX")),
        (
            "null_cans_code",
            _cancelled()
            & (
                F.col("cancellation_code").isNull()
                | F.col("cancellation_code").contains("Item Out of Stock")
                | F.col("cancellation_code").contains("std:011")
            ),
        ),
        ("null_cans_dt_time", _cancelled() & F.col("cancelled_at").isNull()),
        ("null_ord_stats", F.col("order_status").isNull()),
        ("null_fulfil_status", F.col("fulfillment_status").isNull()),
        ("null_itm_cat", F.col("sub_category").isNull()),
        ("null_cat_cons", F.col("category").isNull()),
        ("null_sell_pincode", _null_or_contains("seller_pincode", "XXXX")),
        ("null_prov_id", F.col("provider_id").isNull()),
        ("null_itm_id", F.col("item_id").isNull()),
        ("null_sell_np", F.col("seller_np").isNull()),
        ("null_net_ord_id", F.col("network_order_id").isNull()),
        ("null_sell_cty", F.col("seller_city").isNull()),
    ]


QUALITY_COLUMNS = ("ord_date", "seller_np", *QUALITY_COUNTER_NAMES, "total_orders", "total_canceled_orders")


def quality_counters(b2c_lines: DataFrame) -> DataFrame:
    """Missing-value and masking counters per order day and seller app over raw retail lines.

    Lines count when their created-at parses; no other filter applies and
    repeated lines count each time.
    """
    dated = b2c_lines.withColumn("ord_date", C.order_day_from_text("created_at")).where(F.col("ord_date").isNotNull())
    aggs = [F.count_if(cond).alias(name) for name, cond in quality_rules()]
    aggs += [F.count(F.lit(1)).alias("total_orders"), F.count_if(_cancelled()).alias("total_canceled_orders")]
    return dated.groupBy("ord_date", "seller_np").agg(*aggs).select(*QUALITY_COLUMNS)


def data_quality_history(b2c_lines: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """The counters stamped with the run date (today unless given)."""
    stamp = F.current_date() if run_date is None else F.lit(run_date)
    return quality_counters(b2c_lines).select(stamp.alias("curr_date"), *QUALITY_COLUMNS)


def data_quality_report(b2c_lines: DataFrame, report_day: dt.date, run_date: dt.date | None = None) -> DataFrame:
    """The counters of one order day."""
    return data_quality_history(b2c_lines, run_date).where(F.col("ord_date") == F.lit(report_day))


# ------------------------------------------------------------------ coverage


def feed_day_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per (feed, order_date) of raw rows that carry ``order_date``."""
    parts = [df.groupBy("order_date").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("feed"), "*") for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "order_date", "rows")


def available_days(feed_days: dict[str, DataFrame]) -> DataFrame:
    """Order days holding rows per feed, and how many such days each feed has.

    ``feed_days`` maps a feed name to its rows' ``order_date`` (already limited
    to the start date). The day count comes from a window per feed over the
    distinct days, a few hundred rows per feed.
    """
    parts = [df.select(F.lit(name).alias("feed"), "order_date").distinct() for name, df in feed_days.items()]
    days = parts[0]
    for p in parts[1:]:
        days = days.unionByName(p)
    return days.withColumn("feed_days", F.count(F.lit(1)).over(Window.partitionBy("feed")))


def month_range(as_of: dt.date, lag_days: int = 28) -> tuple[dt.date, dt.date]:
    """First and last day of the month holding ``as_of - lag_days``."""
    day = as_of - dt.timedelta(days=lag_days)
    start = day.replace(day=1)
    nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return start, nxt - dt.timedelta(days=1)


def feed_freshness(month_rows: dict[str, DataFrame], check_month: dt.date) -> DataFrame:
    """One row per feed: raw rows in the checked month and whether there are any.

    ``month_rows`` maps a feed to its raw rows already limited to the month.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("feed"), F.lit(check_month).alias("check_month"), "rows"
        )
        for name, df in month_rows.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("fresh", F.col("rows") > 0)


class StaleFeedError(RuntimeError):
    """Raised when a feed has no rows in the checked month."""


def require_fresh(freshness: DataFrame) -> list[tuple[str, int]]:
    """Return (feed, rows) of every feed; raise :class:`StaleFeedError` if any is stale."""
    rows = [(r["feed"], int(r["rows"])) for r in freshness.collect()]
    stale = [f for f, n in rows if n == 0]
    if stale:
        raise StaleFeedError(f"no rows in the checked month for: {', '.join(sorted(stale))}")
    return rows


def load_manifest(raw_counts: DataFrame, fact_counts: DataFrame, version: str) -> DataFrame:
    """Rows per (feed, day, layer) for the raw and fact layers, stamped with a version and time."""
    raw = raw_counts.select("feed", "order_date", F.lit("raw").alias("layer"), "rows")
    fact = fact_counts.select("feed", "order_date", F.lit("fact").alias("layer"), "rows")
    return raw.unionByName(fact).select(
        "*", F.lit(version).alias("version"), F.localtimestamp().alias("stamped_at")
    )


# ------------------------------------------------------------------ pincode coverage


def fact_pincodes(facts: dict[str, DataFrame]) -> DataFrame:
    """(feed, order_date, role, pincode) of every fact row; logistics pick-up is the seller role."""
    roles = {
        "b2c": (("delivery", "delivery_pincode"), ("seller", "seller_pincode")),
        "b2b": (("delivery", "delivery_pincode"),),
        "voucher": (("delivery", "delivery_pincode"),),
        "logistics": (("delivery", "delivery_pincode"), ("seller", "pick_up_pincode")),
    }
    out = None
    for feed, df in facts.items():
        # One row per role out of a single pass over the facts.
        pincodes = F.array(*(F.struct(F.lit(role).alias("role"), F.col(col).alias("pincode")) for role, col in roles[feed]))
        part = df.select(F.lit(feed).alias("feed"), "order_date", F.inline(pincodes))
        out = part if out is None else out.unionByName(part)
    return out


def enrichment_guard(sheet: DataFrame, facts: dict[str, DataFrame], cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Fact days whose geography lookup meets a pincode listed more than once in the sheet."""
    dups = sized_broadcast(duplicated_pincodes(sheet), cfg.broadcast_row_limit)
    touched = fact_pincodes(facts).join(dups, "pincode", "inner")
    return touched.groupBy("feed", "order_date", "role", "pincode").agg(
        F.max("sheet_rows").alias("sheet_rows"),
        F.max("distinct_entries").alias("distinct_entries"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


def unmatched_pincodes(sheet: DataFrame, facts: dict[str, DataFrame], cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Fact pincodes the sheet does not know, per feed and role, with their row count and day span."""
    known = sized_broadcast(sheet.select("pincode").distinct(), cfg.broadcast_row_limit)
    rows = fact_pincodes(facts).where(F.col("pincode").isNotNull()).join(known, "pincode", "left_anti")
    return rows.groupBy("feed", "role", "pincode").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
    )


def pincode_quality_by_app(kept_b2c_lines: DataFrame, sheet: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Monthly delivery-pincode quality per seller app: masked, missing, unknown and resolved lines."""
    known = sized_broadcast(
        sheet.select(F.col("pincode").alias("_known")).distinct().withColumn("_is_known", F.lit(True)),
        cfg.broadcast_row_limit,
    )
    pin = F.col("delivery_pincode")
    up = F.upper(pin)
    lines = kept_b2c_lines.select(
        F.trunc("order_date", "month").alias("month_start"),
        "seller_np",
        (up.contains("XXX") | up.contains("*")).alias("_masked"),
        C.strip_ws(pin).alias("_stripped"),
    )
    lines = lines.withColumn("_key", spread_null_key(F.col("_stripped"), lines))
    joined = lines.join(known, lines["_key"] == known["_known"], "left")
    masked = F.coalesce(F.col("_masked"), F.lit(False))
    missing = ~masked & (F.col("_stripped").isNull() | (F.col("_stripped") == ""))
    unknown = ~masked & ~missing & F.col("_is_known").isNull()
    return joined.groupBy("month_start", "seller_np").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(masked).alias("masked"),
        F.count_if(missing).alias("missing"),
        F.count_if(unknown).alias("unknown"),
        F.count_if(~masked & ~missing & ~unknown).alias("resolved"),
    )


# ------------------------------------------------------------------ rejected and repeated rows


def order_line_rejections(raw: DataFrame, day: Column, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """(record_id, reason) of every order-feed row the fact job drops, by the first rule it fails."""
    reason = (
        F.when(F.col("seller_np").isNull(), F.lit("seller_app_missing"))
        .when(F.col("seller_np").isin(list(cfg.excluded_sellers)), F.lit("seller_app_excluded"))
        .when(day.isNull(), F.lit("bad_order_date"))
        .when(day < F.lit(cfg.start_date), F.lit("before_start"))
    )
    return raw.select(F.col("network_order_id").alias("record_id"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def shipment_rejections(raw_with_day: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """(record_id, reason) of every shipment row the logistics job drops, repeats included.

    Filter failures are classified in one pass. Each cleaned row kept more
    than once adds one ``repeat`` per extra copy; the copies are counted with
    an aggregation (combined map-side) and re-emitted in bounded chunks, so a
    row repeated millions of times never becomes one array or one task.
    """
    rules = shipment_rejection(cfg)
    reason = None
    for name, failing in rules:
        reason = F.when(failing, F.lit(name)) if reason is None else reason.when(failing, F.lit(name))
    classified = raw_with_day.withColumn("_reason", reason)
    dropped = classified.where(F.col("_reason").isNotNull()).select(
        F.col("order_id").alias("record_id"), F.col("_reason").alias("reason")
    )
    derived = derive_shipment_columns(classified.where(F.col("_reason").isNull()), cfg)
    late = derived.where(p2p_cancelled_unassigned(cfg)).select(
        F.col("order_id").alias("record_id"), F.lit("p2p_cancelled_unassigned").alias("reason")
    )
    base_cols = [c for c in LOGISTICS_COLUMNS if not c.startswith(("delivery_d", "delivery_s", "seller_"))]
    copies = (
        derived.where(~p2p_cancelled_unassigned(cfg))
        .groupBy(*base_cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(F.col("order_id").alias("record_id"), (F.col("_copies") - 1).alias("_extra"))
    )
    repeats = repeat_rows(copies, "_extra").select("record_id", F.lit("repeat").alias("reason"))
    return dropped.unionByName(late).unionByName(repeats)


def row_repeats(raw_with_day: DataFrame) -> DataFrame:
    """Rows, distinct whole rows and repeats per order day (NULL day included)."""
    cols = [c for c in raw_with_day.columns if c != "order_date"]
    per_row = raw_with_day.groupBy("order_date", *cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("order_date").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).withColumn("repeats", F.col("rows") - F.col("distinct_rows"))


# ------------------------------------------------------------------ reconciliation


def shipment_order_reconciliation(b2c_facts: DataFrame, logistics_facts: DataFrame) -> DataFrame:
    """Per day: retail orders, how many shipped (on any day), shipments, and shipments without a known order.

    Both sides are reduced to distinct ids before they meet, and the two
    per-day results are combined by a union and one aggregation instead of a
    join.
    """
    # A day whose rows all lack an order id keeps its row, with no orders.
    retail = b2c_facts.select("order_date", F.col("network_order_id").alias("_id")).distinct()
    shipped_ids = (
        logistics_facts.where(F.col("network_retail_order_id").isNotNull())
        .select(F.col("network_retail_order_id").alias("_id"))
        .distinct()
        .withColumn("_shipped", F.lit(True))
    )
    retail_ids = retail.where("_id IS NOT NULL").select("_id").distinct().withColumn("_known", F.lit(True))
    retail_side = retail.join(shipped_ids, "_id", "left").groupBy("order_date").agg(
        F.count("_id").alias("retail_orders"),
        F.count_if(F.col("_shipped").isNotNull()).alias("shipped_orders"),
    )
    ships = logistics_facts.select(
        "order_date", F.col("network_retail_order_id").alias("_rid"), F.col("network_retail_order_id").isNull().alias("_no_id")
    )
    ships = ships.withColumn("_id", spread_null_key(F.col("_rid"), ships))
    ship_side = ships.join(retail_ids, "_id", "left").groupBy("order_date").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("_no_id")).alias("shipments_no_retail_id"),
        F.count_if(~F.col("_no_id") & F.col("_known").isNull()).alias("shipments_unknown_retail"),
    )
    zero = F.lit(0).cast("long")
    both = retail_side.select(
        "order_date", "retail_orders", "shipped_orders", zero.alias("shipments"),
        zero.alias("shipments_no_retail_id"), zero.alias("shipments_unknown_retail"),
    ).unionByName(
        ship_side.select(
            "order_date", zero.alias("retail_orders"), zero.alias("shipped_orders"), "shipments",
            "shipments_no_retail_id", "shipments_unknown_retail",
        )
    )
    return both.groupBy("order_date").agg(
        *[F.sum(c).cast("long").alias(c) for c in (
            "retail_orders", "shipped_orders", "shipments", "shipments_no_retail_id", "shipments_unknown_retail"
        )]
    )


def cross_feed_daily_totals(
    district: DataFrame, b2b_district: DataFrame, voucher_district: DataFrame, logistics_district: DataFrame
) -> DataFrame:
    """One line per day with the orders of each of the four feeds (0 where a feed has none)."""
    tagged = None
    for name, df in (
        ("retail_orders", district),
        ("b2b_orders", b2b_district),
        ("voucher_orders", voucher_district),
        ("shipments", logistics_district),
    ):
        part = df.select("order_date", F.lit(name).alias("_feed"), "total_orders_delivered")
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("order_date").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("_feed") == n, F.col("total_orders_delivered"))), F.lit(0)).cast("long").alias(n)
            for n in ("retail_orders", "b2b_orders", "voucher_orders", "shipments")
        ]
    )
