"""Period-over-period insights: growth by district and sub-category, seller concentration.

Periods are anchored on the latest order day in the data, not on today:

* month to date (MTD): the anchor's month up to the anchor; the previous MTD
  starts a month earlier and lasts as many days, without clamping, so it can
  run into the anchor's month (anchor 2024-03-31 gives 02-01 to 03-02);
* week to date (WTD): from the Monday on or before the anchor; the previous
  WTD starts seven days earlier and lasts as many days.

The anchor and the bounds are one row. They are read back to the driver as
four pairs of dates and used as literals, so the period filters sit on the
order day of the source lines and prune everything outside the two months.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermesh.config import DEFAULT, EtlConfig
from ordermesh.functions.clean import hundredths_share, period_label, whole_percent
from ordermesh.sources.sinks import work_root

PERIOD_BOUND_COLUMNS = (
    "anchor",
    "current_mtd_start",
    "current_mtd_end",
    "prev_mtd_start",
    "prev_mtd_end",
    "current_wtd_start",
    "current_wtd_end",
    "prev_wtd_start",
    "prev_wtd_end",
)


def period_bounds_of(anchor: Column) -> list[Column]:
    """The eight period bounds of an anchor day, as columns named as in :data:`PERIOD_BOUND_COLUMNS`."""
    mtd_start = F.trunc(anchor, "month")
    prev_mtd_start = F.add_months(mtd_start, -1)
    wtd_start = F.trunc(anchor, "week")
    prev_wtd_start = F.date_sub(wtd_start, 7)
    return [
        anchor.alias("anchor"),
        mtd_start.alias("current_mtd_start"),
        anchor.alias("current_mtd_end"),
        prev_mtd_start.alias("prev_mtd_start"),
        F.date_add(prev_mtd_start, F.datediff(anchor, mtd_start)).alias("prev_mtd_end"),
        wtd_start.alias("current_wtd_start"),
        anchor.alias("current_wtd_end"),
        prev_wtd_start.alias("prev_wtd_start"),
        F.date_add(prev_wtd_start, F.datediff(anchor, wtd_start)).alias("prev_wtd_end"),
    ]


def period_bounds(order_days: DataFrame) -> DataFrame:
    """One row of period bounds anchored on the latest ``order_date``; no row without data."""
    anchor = order_days.agg(F.max("order_date").alias("anchor"))
    return anchor.where(F.col("anchor").isNotNull()).select(*period_bounds_of(F.col("anchor")))


@dataclass(frozen=True)
class Periods:
    """Bounds of the four reporting periods (inclusive)."""

    anchor: dt.date
    current_mtd: tuple[dt.date, dt.date]
    prev_mtd: tuple[dt.date, dt.date]
    current_wtd: tuple[dt.date, dt.date]
    prev_wtd: tuple[dt.date, dt.date]

    @classmethod
    def of(cls, order_days: DataFrame) -> "Periods | None":
        row = period_bounds(order_days).first()
        if row is None:
            return None
        return cls(
            row["anchor"],
            (row["current_mtd_start"], row["current_mtd_end"]),
            (row["prev_mtd_start"], row["prev_mtd_end"]),
            (row["current_wtd_start"], row["current_wtd_end"]),
            (row["prev_wtd_start"], row["prev_wtd_end"]),
        )

    @classmethod
    def placeholder(cls) -> "Periods":
        """Periods for building an empty result with the right columns when there is no data."""
        d = dt.date(1970, 1, 1)
        return cls(d, (d, d), (d, d), (d, d), (d, d))

    def named(self) -> dict[str, tuple[dt.date, dt.date]]:
        return {
            "current_mtd": self.current_mtd,
            "prev_mtd": self.prev_mtd,
            "current_wtd": self.current_wtd,
            "prev_wtd": self.prev_wtd,
        }

    def earliest(self) -> dt.date:
        return min(lo for lo, _ in self.named().values())


def _within(bounds: tuple[dt.date, dt.date]) -> Column:
    return F.col("order_date").between(F.lit(bounds[0]), F.lit(bounds[1]))


# ------------------------------------------------------------------ district growth

_MEASURES = (("demand", "total_orders_delivered"), ("intrastate", "intrastate_orders"), ("intradistrict", "intradistrict_orders"))
_PERIODS = ("current_mtd", "prev_mtd", "current_wtd", "prev_wtd")
_PERIOD_COLUMNS = [f"{p}_{m}" for pair in (("current_mtd", "prev_mtd"), ("current_wtd", "prev_wtd")) for m, _ in _MEASURES for p in pair]

GROWTH_COLUMNS = (
    "delivery_state",
    "delivery_district",
    *_PERIOD_COLUMNS,
    "total_gain",
    "intrastate_gain",
    "intradistrict_gain",
    "total_gain_percent",
    "intrastate_gain_percent",
    "intradistrict_gain_percent",
    "wtd_total_gain",
    "wtd_intrastate_gain",
    "wtd_intradistrict_gain",
    "wtd_total_gain_percent",
    "wtd_intrastate_gain_percent",
    "wtd_intradistrict_gain_percent",
    "current_period",
    "prev_period",
    "current_wtd_period",
    "prev_wtd_period",
)


def _period_sums(district: DataFrame, periods: Periods) -> DataFrame:
    """Per (delivery state, district): each period's three sums and its row count."""
    named = periods.named()
    rows = district.where(F.col("order_date").between(F.lit(periods.earliest()), F.lit(periods.anchor)))
    aggs = []
    for p, bounds in named.items():
        inside = _within(bounds)
        for m, src in _MEASURES:
            aggs.append(F.coalesce(F.sum(F.when(inside, F.col(src))), F.lit(0)).cast("long").alias(f"{p}_{m}"))
        aggs.append(F.count_if(inside).alias(f"_n_{p}"))
    return rows.groupBy("delivery_state", "delivery_district").agg(*aggs)


def _percent(gain: Column, prev: Column) -> Column:
    return F.when(prev == 0, F.lit(100.0)).otherwise(hundredths_share(gain, prev))


def _with_gains(df: DataFrame, periods: Periods, sep: str = " to ") -> DataFrame:
    out = df
    for prefix, cur, prev in (("", "current_mtd", "prev_mtd"), ("wtd_", "current_wtd", "prev_wtd")):
        for label, m in (("total", "demand"), ("intrastate", "intrastate"), ("intradistrict", "intradistrict")):
            gain = F.col(f"{cur}_{m}") - F.col(f"{prev}_{m}")
            out = out.withColumn(f"{prefix}{label}_gain", gain.cast("long"))
            out = out.withColumn(f"{prefix}{label}_gain_percent", _percent(gain, F.col(f"{prev}_{m}")))
    labels = {
        "current_period": periods.current_mtd,
        "prev_period": periods.prev_mtd,
        "current_wtd_period": periods.current_wtd,
        "prev_wtd_period": periods.prev_wtd,
    }
    for name, (lo, hi) in labels.items():
        out = out.withColumn(name, period_label(F.lit(lo), F.lit(hi), sep))
    return out.select(*GROWTH_COLUMNS)


def district_growth(district: DataFrame, periods: Periods) -> DataFrame:
    """MTD and WTD growth per delivery state and district, in the dashboard's row shape.

    A key with current-MTD rows and no NULL part is one row holding every
    period. Any other key is one row per period it appears in, with the other
    periods zero: the shape the dashboard's period-by-period outer joins give.
    It is computed in one aggregation; the split rows come from ``explode``.
    """
    sums = _period_sums(district, periods)
    value_cols = [f"{p}_{m}" for p in _PERIODS for m, _ in _MEASURES]

    def only(period: str | None) -> Column:
        fields = [
            (F.col(c) if period is None or c.startswith(period + "_") else F.lit(0).cast("long")).alias(c)
            for c in value_cols
        ]
        return F.struct(*fields)

    merged = (F.col("_n_current_mtd") > 0) & F.col("delivery_state").isNotNull() & F.col("delivery_district").isNotNull()
    split = F.filter(
        F.array(*[F.struct(F.col(f"_n_{p}").alias("n"), only(p).alias("v")) for p in _PERIODS]),
        lambda e: e["n"] > 0,
    )
    shapes = F.when(merged, F.array(F.struct(F.lit(1).cast("long").alias("n"), only(None).alias("v")))).otherwise(split)
    rows = sums.select("delivery_state", "delivery_district", F.explode(shapes).alias("_r")).select(
        "delivery_state", "delivery_district", "_r.v.*"
    )
    return _with_gains(rows, periods).orderBy(*_growth_order())


def _growth_order() -> list[Column]:
    """Highest total, then intrastate, then intradistrict MTD gain percentage first."""
    return [F.desc("total_gain_percent"), F.desc("intrastate_gain_percent"), F.desc("intradistrict_gain_percent")]


def district_growth_merged(district: DataFrame, periods: Periods) -> DataFrame:
    """MTD and WTD growth with exactly one row per delivery state and district (NULLs as values)."""
    sums = _period_sums(district, periods)
    present = F.lit(False)
    for p in _PERIODS:
        present = present | (F.col(f"_n_{p}") > 0)
    return _with_gains(sums.where(present), periods).orderBy(*_growth_order())


def subcategory_growth(subcategory: DataFrame, periods: Periods) -> DataFrame:
    """MTD order growth per sub-category against the previous MTD period.

    ``NULL``, empty and ``UNDEFINED`` (any case) sub-categories are left out.
    The gain percentage is rounded to hundredths and then to a whole number.
    """
    cur, prev = periods.current_mtd, periods.prev_mtd
    rows = subcategory.where(_within(cur) | _within(prev)).where(
        F.col("sub_category").isNotNull() & (F.col("sub_category") != "") & (F.upper("sub_category") != "UNDEFINED")
    )
    sums = rows.groupBy("sub_category").agg(
        F.coalesce(F.sum(F.when(_within(cur), F.col("total_orders_delivered"))), F.lit(0)).cast("long").alias("current_mtd_demand"),
        F.coalesce(F.sum(F.when(_within(prev), F.col("total_orders_delivered"))), F.lit(0)).cast("long").alias("prev_mtd_demand"),
    )
    gain = F.col("current_mtd_demand") - F.col("prev_mtd_demand")
    return sums.select(
        "sub_category",
        "current_mtd_demand",
        "prev_mtd_demand",
        gain.cast("long").alias("gain"),
        F.when(F.col("prev_mtd_demand") == 0, F.lit(100)).otherwise(whole_percent(gain, F.col("prev_mtd_demand"))).cast("int").alias("gain_percent"),
        period_label(F.lit(cur[0]), F.lit(cur[1]), " - ").alias("current_period"),
        period_label(F.lit(prev[0]), F.lit(prev[1]), " - ").alias("prev_period"),
    ).orderBy(F.desc("gain_percent"))


# ------------------------------------------------------------------ seller concentration

CONCENTRATION_SCHEMA = T.StructType(
    [T.StructField("current_period", T.StringType()), T.StructField("percentage_of_providers_meeting_80p", T.DoubleType())]
)


def seller_concentration(b2c_facts: DataFrame, anchor: dt.date | None, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Share of providers that together hold at most 80% of the latest month's distinct orders.

    Providers are ranked by distinct orders, descending; a provider's running
    sum includes every provider with at least as many orders, so ties pass or
    fail together. The window runs over the histogram of per-provider order
    counts (a few hundred rows at most), never over providers or orders.
    """
    spark = b2c_facts.sparkSession
    if anchor is None:
        return spark.createDataFrame([], CONCENTRATION_SCHEMA)
    month = b2c_facts.where(F.col("order_date").between(F.lit(anchor.replace(day=1)), F.lit(anchor)))
    # The month's distinct (provider, order) pairs, computed and checkpointed once: the total
    # and the per-provider counts both read them instead of rebuilding the facts.
    work_root(spark)
    pairs = month.groupBy("provider_key", "network_order_id").agg(F.min("order_date").alias("first_day")).checkpoint(eager=True)
    totals = pairs.agg(F.count_distinct("network_order_id").alias("total"), F.min("first_day").alias("first_day")).first()
    return _concentration(pairs.groupBy("provider_key").agg(F.count("network_order_id").alias("n")), totals, anchor, cfg)


def sketched_seller_concentration(daily: DataFrame, anchor: dt.date | None, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """:func:`seller_concentration` estimated from (order_date, provider_key, sketch), the sketched orders of each day."""
    spark = daily.sparkSession
    if anchor is None:
        return spark.createDataFrame([], CONCENTRATION_SCHEMA)
    month = daily.where(F.col("order_date").between(F.lit(anchor.replace(day=1)), F.lit(anchor)))
    work_root(spark)
    merged = month.groupBy("provider_key").agg(F.hll_union_agg("sketch").alias("sketch"), F.min("order_date").alias("first_day")).checkpoint(eager=True)
    totals = merged.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("total"), F.min("first_day").alias("first_day")).first()
    return _concentration(merged.select("provider_key", F.hll_sketch_estimate("sketch").alias("n")), totals, anchor, cfg)


def _concentration(per_provider: DataFrame, totals: Row, anchor: dt.date, cfg: EtlConfig) -> DataFrame:
    total = int(totals["total"] or 0)
    first_day = totals["first_day"]
    if first_day is None:
        return per_provider.sparkSession.createDataFrame([], CONCENTRATION_SCHEMA)

    histogram = per_provider.groupBy("n").agg(
        F.count(F.lit(1)).alias("groups"), F.count("provider_key").alias("named_groups")
    )
    w = Window.orderBy(F.desc("n")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = histogram.withColumn("cum", F.sum(F.col("n") * F.col("groups")).over(w))
    passes = F.col("cum") * cfg.concentration_denominator <= F.lit(total) * cfg.concentration_numerator
    summary = ranked.agg(
        F.coalesce(F.sum(F.when(passes, F.col("groups"))), F.lit(0)).alias("meeting"),
        F.sum("named_groups").alias("providers"),
    )
    share = F.try_divide(F.lit(100.0) * F.col("meeting").cast("double"), F.col("providers").cast("double"))
    return summary.select(
        period_label(F.lit(first_day), F.lit(anchor), " - ").alias("current_period"),
        share.cast("double").alias("percentage_of_providers_meeting_80p"),
    )
