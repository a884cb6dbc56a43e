"""Jobs over a folder of raw tables.

Each public function takes a ``SparkSession`` and the folder holding the raw
tables (``b2c_order_lines``, ``pincode_areas`` and so on, one Parquet file or
folder each) and returns the result as a lazy ``DataFrame``. They wire the
readers in :mod:`ordermesh.sources` to the operators in
:mod:`ordermesh.operators`; the operators themselves know nothing of paths.

A :class:`Tables` object memoises what several jobs share within one run: the
size-checked pincode lookup and the fact DataFrames (lazy plans, not cached
data).
"""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh import schemas
from ordermesh.config import DEFAULT, EtlConfig
from ordermesh.operators import approx as AP
from ordermesh.operators import dims as D
from ordermesh.operators import facts as FX
from ordermesh.operators import forecast as FC
from ordermesh.operators import insights as I
from ordermesh.operators import latency as LT
from ordermesh.operators import marts as M
from ordermesh.operators import quality as Q
from ordermesh.operators import supply as SP
from ordermesh.operators import trends as TR
from ordermesh.operators.geo import PincodeLookup
from ordermesh.sources import feeds


_LOOKUPS: dict[tuple, PincodeLookup] = {}


def _sheet_key(spark: SparkSession, path: str, cfg: EtlConfig) -> tuple | None:
    """Session, sheet location, settings and the size and time of every sheet file; None when not local."""
    if "://" in path or not os.path.exists(path):
        return None
    files = [path] if os.path.isfile(path) else sorted(
        os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs
    )
    stamp = tuple((f, os.stat(f).st_size, os.stat(f).st_mtime_ns) for f in files)
    return (spark.sparkContext.applicationId, path, cfg, stamp)


class Tables:
    """Raw tables of one folder and the facts derived from them.

    ``staged`` optionally maps feeds to their day-partitioned staged copies
    (see :func:`ordermesh.plans.refresh.stage_feeds` and
    :class:`ordermesh.plans.intake.Intake`). A feed read from its
    staged copy filters on the ``order_date`` partition column, so a job over
    a range of days opens only those days' folders instead of parsing the
    order day of every raw line.

    ``roots`` optionally names other folders for single tables, such as a
    feed delivered again.
    """

    def __init__(
        self, spark: SparkSession, root: str, cfg: EtlConfig = DEFAULT, staged: dict[str, str | tuple[str, ...]] | None = None, roots: dict[str, str] | None = None
    ):
        self.spark = spark
        self.root = root
        self.cfg = cfg
        self.staged = dict(staged or {})
        self.roots = dict(roots or {})

    def folder(self, name: str) -> str:
        """The folder that holds a raw table."""
        return self.roots.get(name, self.root)

    def raw(self, name: str) -> DataFrame:
        return feeds.read_raw(self.spark, self.folder(name), name)

    def feed(self, feed: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        if feed in self.staged:
            return feeds.read_staged_feed(self.spark, self.staged[feed], feed, start, end)
        return feeds.read_feed(self.spark, self.folder(schemas.FEED_TABLES[feed]), feed, start, end)

    def kept_feed(self, feed: str, end: dt.date | None = None, start: dt.date | None = None) -> DataFrame:
        """Raw rows of an order feed from the configured start date (or a later ``start``) on."""
        lo = self.cfg.start_date if start is None else max(start, self.cfg.start_date)
        return self.feed(feed, lo, end)

    @cached_property
    def sheet(self) -> DataFrame:
        return feeds.read_pincode_sheet(self.spark, self.folder("pincode_areas"))

    @cached_property
    def lookup(self) -> PincodeLookup:
        """The size-checked lookup, shared by every job of the session over the same, unchanged sheet."""
        key = _sheet_key(self.spark, feeds.table_path(self.folder("pincode_areas"), "pincode_areas"), self.cfg)
        if key is None:
            return PincodeLookup.build(self.sheet, self.cfg)
        if key not in _LOOKUPS:
            _LOOKUPS[key] = PincodeLookup.build(self.sheet, self.cfg)
        return _LOOKUPS[key]

    def b2c_facts(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        return FX.b2c_order_facts(self.kept_feed("b2c", end, start), self.lookup, self.cfg)

    def b2b_facts(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        return FX.b2b_order_facts(self.kept_feed("b2b", end, start), self.lookup, self.cfg)

    def voucher_facts(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        return FX.voucher_order_facts(self.kept_feed("voucher", end, start), self.lookup, self.cfg)

    def logistics_facts(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        if "logistics" in self.staged:
            # Staged rows all have a day on or after the start date; the others would be dropped anyway.
            return FX.logistics_facts(self.feed("logistics", start, end), self.lookup, self.cfg)
        # The logistics filter tests NULL fields itself, so rows without a day are read too.
        rows = self.raw("shipment_updates").withColumn(
            "order_date", feeds.feed_order_day("logistics")
        )
        if start is not None:
            rows = rows.where(F.col("order_date") >= F.lit(start))
        if end is not None:
            rows = rows.where(F.col("order_date") <= F.lit(end))
        return FX.logistics_facts(rows, self.lookup, self.cfg)

    def catalogue(self) -> DataFrame:
        return FX.seller_catalogue(feeds.read_catalogue(self.spark, self.folder("catalogue_listings"), self.cfg), self.lookup)

    def facts(self, feed: str) -> DataFrame:
        return {
            "b2c": self.b2c_facts,
            "b2b": self.b2b_facts,
            "voucher": self.voucher_facts,
            "logistics": self.logistics_facts,
        }[feed]()


# ------------------------------------------------------------------ facts


def b2c_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Retail facts: one row per order day, order and sub-category."""
    return Tables(spark, root).b2c_facts()


def b2b_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Business-to-business facts: one row per order day and order."""
    return Tables(spark, root).b2b_facts()


def voucher_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Gift-voucher facts: one row per order day and order."""
    return Tables(spark, root).voucher_facts()


def logistics_facts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, de-duplicated shipments with pick-up and delivery geography."""
    return Tables(spark, root).logistics_facts()


def seller_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The seller table built from catalogue listings."""
    return Tables(spark, root).catalogue()


# ------------------------------------------------------------------ daily marts


def district_orders(spark: SparkSession, root: str) -> DataFrame:
    """Daily retail orders per seller-to-buyer district lane."""
    return M.district_orders(Tables(spark, root).b2c_facts())


def category_orders(spark: SparkSession, root: str) -> DataFrame:
    """Daily retail orders per category label and lane."""
    return M.category_orders(Tables(spark, root).b2c_facts())


def subcategory_orders(spark: SparkSession, root: str) -> DataFrame:
    """Daily retail orders per category label, sub-category and lane."""
    return M.subcategory_orders(Tables(spark, root).b2c_facts())


def b2b_district_orders(spark: SparkSession, root: str) -> DataFrame:
    """Daily business-to-business orders and items per delivery district."""
    return M.b2b_district_orders(Tables(spark, root).b2b_facts())


def voucher_district_orders(spark: SparkSession, root: str) -> DataFrame:
    """Daily gift-voucher orders and items per delivery district."""
    return M.voucher_district_orders(Tables(spark, root).voucher_facts())


def logistics_district_orders(spark: SparkSession, root: str) -> DataFrame:
    """Daily shipments per pick-up-to-delivery lane."""
    return M.logistics_district_orders(Tables(spark, root).logistics_facts())


def logistics_category_orders(spark: SparkSession, root: str) -> DataFrame:
    """Daily shipped retail orders per retail category and lane."""
    return M.logistics_category_orders(Tables(spark, root).logistics_facts())


def _daily_marts(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        M.district_orders(t.b2c_facts()),
        M.b2b_district_orders(t.b2b_facts()),
        M.voucher_district_orders(t.voucher_facts()),
        M.logistics_district_orders(t.logistics_facts()),
    )


def monthly_district_orders(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders per lane for the four feeds, tagged by domain."""
    return M.monthly_district_orders(*_daily_marts(Tables(spark, root)))


def subcategory_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Orders per category, sub-category and delivery district, with category-level ALL rows."""
    facts = Tables(spark, root).b2c_facts()
    return M.subcategory_penetration(M.category_orders(facts), M.subcategory_orders(facts))


def summary_feed(spark: SparkSession, root: str) -> DataFrame:
    """Monthly transactions per domain as landing-page records."""
    return M.summary_feed(M.monthly_district_orders(*_daily_marts(Tables(spark, root))))


# ------------------------------------------------------------------ dimensions


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct retail order days."""
    return D.dim_dates(Tables(spark, root).b2c_facts())


def b2b_dim_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct business-to-business order days."""
    return D.dim_dates(Tables(spark, root).b2b_facts())


def dim_categories(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (category label, sub-category) pairs of the retail facts."""
    return D.dim_categories(Tables(spark, root).b2c_facts())


def dim_districts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (state, district) pairs of the pincode sheet."""
    return D.dim_districts(Tables(spark, root).sheet)


def transacting_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct retail providers per day, category pair and seller geography."""
    return D.transacting_sellers(Tables(spark, root).b2c_facts())


def monthly_providers(spark: SparkSession, root: str) -> DataFrame:
    """Monthly roster of catalogue providers."""
    return D.monthly_providers(Tables(spark, root).catalogue())


def logistics_providers(spark: SparkSession, root: str) -> DataFrame:
    """Daily roster of logistics providers per carrier."""
    return D.logistics_providers(Tables(spark, root).logistics_facts())


def logistics_monthly_providers(spark: SparkSession, root: str) -> DataFrame:
    """Monthly roster of logistics providers."""
    return D.logistics_monthly_providers(D.logistics_providers(Tables(spark, root).logistics_facts()))


# ------------------------------------------------------------------ insights


def _b2c_order_days(t: Tables) -> DataFrame:
    """Order days of the kept retail lines: exactly the days of the retail facts, without the collapse."""
    return FX.kept_order_lines(t.kept_feed("b2c"), t.cfg).select("order_date")


def _periods(t: Tables) -> I.Periods | None:
    return I.Periods.of(_b2c_order_days(t))


def period_bounds(spark: SparkSession, root: str) -> DataFrame:
    """MTD and WTD periods and their predecessors, anchored on the latest retail order day."""
    return I.period_bounds(_b2c_order_days(Tables(spark, root)))


def _growth(spark: SparkSession, root: str, build) -> DataFrame:
    t = Tables(spark, root)
    periods = _periods(t)
    district = M.district_orders(t.b2c_facts())
    if periods is None:
        return build(district, I.Periods.placeholder()).limit(0)
    return build(district, periods)


def district_growth(spark: SparkSession, root: str) -> DataFrame:
    """MTD and WTD growth per delivery district, in the dashboard's row shape."""
    return _growth(spark, root, I.district_growth)


def district_growth_merged(spark: SparkSession, root: str) -> DataFrame:
    """MTD and WTD growth with one row per delivery state and district."""
    return _growth(spark, root, I.district_growth_merged)


def subcategory_growth(spark: SparkSession, root: str) -> DataFrame:
    """MTD order growth per sub-category."""
    t = Tables(spark, root)
    periods = _periods(t)
    sub = M.subcategory_orders(t.b2c_facts())
    if periods is None:
        return I.subcategory_growth(sub, I.Periods.placeholder()).limit(0)
    return I.subcategory_growth(sub, periods)


def latest_b2c_day(t: Tables) -> dt.date | None:
    return _b2c_order_days(t).agg(F.max("order_date")).first()[0]


def seller_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of providers holding at most 80% of the latest month's retail orders."""
    t = Tables(spark, root)
    return I.seller_concentration(t.b2c_facts(), latest_b2c_day(t), t.cfg)


# ------------------------------------------------------------------ quality and coverage

ORDER_FEEDS = ("b2c", "b2b", "voucher", "logistics")


def latest_parsed_b2c_day(t: Tables) -> dt.date | None:
    """The latest day that any retail line names, kept or not."""
    day = feeds.feed_order_day("b2c")
    return t.raw("b2c_order_lines").select(day.alias("d")).agg(F.max("d")).first()[0]


def data_quality_history(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value and masking counters per order day and seller app, stamped with today."""
    return Q.data_quality_history(Tables(spark, root).raw("b2c_order_lines"))


def day_to_report(t: Tables, day: dt.date | None = None) -> dt.date:
    """``day``, or the latest day the retail feed holds."""
    return day or latest_parsed_b2c_day(t) or dt.date.today() - dt.timedelta(days=1)


def data_quality_report(spark: SparkSession, root: str, report_day: dt.date | None = None) -> DataFrame:
    """The counters of one order day; by default the latest day the retail feed holds."""
    t = Tables(spark, root)
    return Q.data_quality_report(t.raw("b2c_order_lines"), day_to_report(t, report_day))


def feed_freshness(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Rows per feed in the month that held the day four weeks before ``as_of``.

    Without ``as_of`` the run date is taken as the morning after the latest
    retail order day, as for a nightly run over this data.
    """
    t = Tables(spark, root)
    return freshness_of(t, as_of or data_anchored_as_of(t))


def freshness_of(t: Tables, as_of: dt.date) -> DataFrame:
    lo, hi = Q.month_range(as_of)
    month_rows = {}
    for feed in ORDER_FEEDS:
        if feed == "logistics" and feed not in t.staged:
            # A range on the stored timestamp, so Parquet statistics can skip row groups.
            nxt = hi + dt.timedelta(days=1)
            month_rows[feed] = t.raw("shipment_updates").where(
                (F.col("order_created_at") >= F.lit(dt.datetime.combine(lo, dt.time())))
                & (F.col("order_created_at") < F.lit(dt.datetime.combine(nxt, dt.time())))
            )
        else:
            month_rows[feed] = t.feed(feed, lo, hi)
    return Q.feed_freshness(month_rows, lo)


def data_anchored_as_of(t: Tables) -> dt.date:
    """The morning after the latest retail order day: the run date of a nightly job on this data."""
    latest = latest_parsed_b2c_day(t) or dt.date.today()
    return latest + dt.timedelta(days=1)


def available_days(spark: SparkSession, root: str) -> DataFrame:
    """Order days on or after the start date holding rows, per raw feed."""
    t = Tables(spark, root)
    return Q.available_days({f: t.feed(f, t.cfg.start_date).select("order_date") for f in ORDER_FEEDS})


def staged_day_counts(t: Tables) -> DataFrame:
    """Rows per (feed, day) that staging lands: raw rows with an order day on or after the start date."""
    return Q.feed_day_counts({f: t.feed(f, t.cfg.start_date) for f in ORDER_FEEDS})


def fact_day_counts(t: Tables) -> DataFrame:
    return Q.feed_day_counts({f: t.facts(f) for f in ORDER_FEEDS})


def load_manifest(spark: SparkSession, root: str, version: str = "unversioned") -> DataFrame:
    """Rows per feed, day and layer (raw, fact), stamped with the run version and time."""
    t = Tables(spark, root)
    return Q.load_manifest(staged_day_counts(t), fact_day_counts(t), version)


def enrichment_guard(spark: SparkSession, root: str) -> DataFrame:
    """Fact days whose pincode lookup meets a pincode listed more than once in the sheet."""
    t = Tables(spark, root)
    return Q.enrichment_guard(t.sheet, {f: t.facts(f) for f in ORDER_FEEDS}, t.cfg)


def unmatched_pincodes(spark: SparkSession, root: str) -> DataFrame:
    """Fact pincodes missing from the pincode sheet."""
    t = Tables(spark, root)
    return Q.unmatched_pincodes(t.sheet, {f: t.facts(f) for f in ORDER_FEEDS}, t.cfg)


def pincode_quality_by_app(spark: SparkSession, root: str) -> DataFrame:
    """Monthly delivery-pincode quality per seller app."""
    t = Tables(spark, root)
    return Q.pincode_quality_by_app(FX.kept_order_lines(t.kept_feed("b2c"), t.cfg), t.sheet, t.cfg)


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row the fact jobs drop, with the first rule it fails."""
    t = Tables(spark, root)
    parts = []
    for feed in ("b2c", "b2b", "voucher"):
        raw = t.raw(schemas.FEED_TABLES[feed])
        parts.append(
            Q.order_line_rejections(raw, feeds.feed_order_day(feed), t.cfg).select(F.lit(feed).alias("feed"), "*")
        )
    ships = t.raw("shipment_updates").withColumn("order_date", feeds.feed_order_day("logistics"))
    parts.append(Q.shipment_rejections(ships, t.cfg).select(F.lit("logistics").alias("feed"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and exact repeats per raw feed and order day."""
    t = Tables(spark, root)
    parts = []
    for feed, table in (*schemas.FEED_TABLES.items(), ("catalogue", "catalogue_listings")):
        raw = t.raw(table).withColumn("order_date", feeds.feed_order_day(feed))
        parts.append(Q.row_repeats(raw).select(F.lit(feed).alias("feed"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "order_date", "rows", "distinct_rows", "repeats")


def shipment_order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Retail orders against logistics shipments, per day."""
    t = Tables(spark, root)
    return Q.shipment_order_reconciliation(t.b2c_facts(), t.logistics_facts())


def cross_feed_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders of the four feeds per day."""
    return Q.cross_feed_daily_totals(*_daily_marts(Tables(spark, root)))


# ------------------------------------------------------------------ dashboard views


def state_daily_orders(spark: SparkSession, root: str) -> DataFrame:
    """Daily retail orders between seller and delivery states."""
    return TR.state_daily_orders(M.district_orders(Tables(spark, root).b2c_facts()))


def weekly_district_orders(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retail orders per lane."""
    return TR.weekly_district_orders(M.district_orders(Tables(spark, root).b2c_facts()))


def lane_flow_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly state-to-state matrix of retail orders with month shares."""
    return TR.lane_flow_monthly(M.district_orders(Tables(spark, root).b2c_facts()))


def category_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Monthly category mix of retail orders per delivery state."""
    return TR.category_share_by_state(M.category_orders(Tables(spark, root).b2c_facts()))


def cancellation_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cancelled share of retail fact rows per category label."""
    return TR.cancellation_rate_by_category(Tables(spark, root).b2c_facts())


def new_providers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly active, new and returning retail providers."""
    return TR.new_providers_monthly(Tables(spark, root).b2c_facts())


# ------------------------------------------------------------------ approximate views and forecast


def approx_district_distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct orders per day and delivery district."""
    return AP.approx_district_distinct_orders(Tables(spark, root).b2c_facts())


def approx_items_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate item quantiles per month and category label."""
    return AP.approx_items_quantiles(Tables(spark, root).b2c_facts())


def approx_top_providers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate monthly top 20 retail providers by distinct orders."""
    return AP.approx_top_providers(Tables(spark, root).b2c_facts())


def order_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily retail orders per delivery state for the last four weeks, forecast from the weeks before."""
    return FC.order_volume_forecast(M.district_orders(Tables(spark, root).b2c_facts()))


def logistics_assignment_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per day and carrier: shipments, assigned shipments and approximate assignment-latency percentiles."""
    t = Tables(spark, root)
    rows = t.raw("shipment_updates").withColumn("order_date", feeds.feed_order_day("logistics"))
    return LT.logistics_assignment_latency(FX.distinct_timed_shipments(rows, t.cfg))


def provider_churn_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly active, retained and lost retail providers."""
    return TR.provider_churn_monthly(Tables(spark, root).b2c_facts())


# ------------------------------------------------------------------ supply and arrivals


def late_line_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lines per feed, arrival day and days since their order day."""
    return SP.late_line_arrival_profile(Tables(spark, root).raw("feed_arrivals"))


def public_active_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Monthly active sellers per country, state and district, small numbers withheld."""
    t = Tables(spark, root)
    return SP.public_active_sellers(D.monthly_providers(t.catalogue()), D.logistics_monthly_providers(D.logistics_providers(t.logistics_facts())))


def subcategory_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Sub-categories that retail orders hold together."""
    return SP.subcategory_affinity(Tables(spark, root).b2c_facts())


def catalogue_activation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sellers that list and that sell each sub-category."""
    t = Tables(spark, root)
    return SP.catalogue_activation(feeds.read_catalogue(spark, root, t.cfg), t.b2c_facts(), t.cfg)
