"""Daily retail order forecast per delivery state.

The model is a multiplicative level x weekday x trend forecast fitted on the
weeks before the held-out window:

* level: a state's mean daily orders over the last four weeks before the window
  (days without orders count as 0);
* weekday: the network-wide share of orders falling on each weekday over the
  last eight weeks, so a small state borrows the weekly rhythm of the whole
  network instead of repeating its own noise;
* trend: the network-wide week-over-week growth, estimated from the last four
  weeks against the four before, compounded from the middle of the level
  window to the forecast day.

Everything is an aggregation over the daily series (a handful of states times
a few hundred days); the few network-wide statistics (seven weekday factors
and one growth rate) come back to the driver as numbers and return to the
plan as literals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.sources.sinks import work_root

LEVEL_DAYS = 28
PROFILE_DAYS = 56


def daily_state_orders(district: DataFrame) -> DataFrame:
    """Orders per (delivery state code, day) from the district mart; NULL code is a series."""
    return district.groupBy("delivery_state_code", "order_date").agg(
        F.sum("total_orders_delivered").cast("long").alias("orders")
    )


def order_volume_forecast(district: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast the last ``horizon`` days of history from the days before them, next to the actuals.

    The daily series (one row per state and day) is checkpointed once, so the
    three passes over it never recompute the facts and marts beneath it.
    """
    spark = district.sparkSession
    work_root(spark)
    daily = daily_state_orders(district).checkpoint(eager=True)
    latest = daily.agg(F.max("order_date")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "delivery_state_code string, order_date date, predicted_orders double, actual_orders bigint")
    window_start = latest - dt.timedelta(days=horizon - 1)
    level_start = window_start - dt.timedelta(days=LEVEL_DAYS)
    profile_start = window_start - dt.timedelta(days=PROFILE_DAYS)

    history = daily.where(F.col("order_date") < F.lit(window_start))
    recent = history.where(F.col("order_date") >= F.lit(profile_start))

    stats = recent.agg(
        *[F.sum(F.when(F.dayofweek("order_date") == d, F.col("orders"))).alias(f"d{d}") for d in range(1, 8)],
        F.sum(F.when(F.col("order_date") >= F.lit(level_start), F.col("orders"))).alias("last"),
        F.sum(F.when(F.col("order_date") < F.lit(level_start), F.col("orders"))).alias("before"),
    ).first()
    by_day = [float(stats[f"d{d}"] or 0.0) for d in range(1, 8)]
    mean_day = sum(by_day) / 7.0
    weekday = [b / mean_day if mean_day > 0 else 1.0 for b in by_day]
    last, before = float(stats["last"] or 0.0), float(stats["before"] or 0.0)
    weekly_growth = (last / before) ** (7.0 / LEVEL_DAYS) if last > 0 and before > 0 else 1.0

    series = history.select("delivery_state_code").distinct()
    levels = (
        history.where(F.col("order_date") >= F.lit(level_start))
        .groupBy("delivery_state_code")
        .agg((F.sum("orders") / F.lit(float(LEVEL_DAYS))).alias("level"))
    )
    grid = series.join(levels, series["delivery_state_code"].eqNullSafe(levels["delivery_state_code"]), "left").select(
        series["delivery_state_code"],
        F.coalesce(levels["level"], F.lit(0.0)).alias("level"),
        F.explode(F.sequence(F.lit(window_start), F.lit(latest))).alias("order_date"),
    )
    factor = F.element_at(F.array(*[F.lit(w) for w in weekday]), F.dayofweek("order_date"))
    # Weeks between the middle of the level window and the forecast day.
    weeks_ahead = (F.datediff("order_date", F.lit(level_start)) - F.lit(LEVEL_DAYS / 2.0)) / F.lit(7.0)
    predicted = F.col("level") * factor * F.pow(F.lit(weekly_growth), weeks_ahead)

    actual = daily.where(F.col("order_date") >= F.lit(window_start)).select(
        F.col("delivery_state_code").alias("_code"), F.col("order_date").alias("_day"), "orders"
    )
    joined = grid.join(
        actual,
        grid["delivery_state_code"].eqNullSafe(actual["_code"]) & (grid["order_date"] == actual["_day"]),
        "left",
    )
    return joined.select(
        "delivery_state_code",
        "order_date",
        F.greatest(predicted, F.lit(0.0)).cast("double").alias("predicted_orders"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("actual_orders"),
    )


def seasonal_naive(district: DataFrame, horizon: int = 28) -> DataFrame:
    """The baseline: each window day predicted by the same weekday of the last full week before the window."""
    work_root(district.sparkSession)
    district = district.checkpoint(eager=True)
    daily = daily_state_orders(district)
    latest = daily.agg(F.max("order_date")).first()[0]
    window_start = latest - dt.timedelta(days=horizon - 1)
    # Last Monday-to-Sunday week ending before the window.
    last_sunday = window_start - dt.timedelta(days=window_start.isoweekday() % 7 or 7)
    week_start = last_sunday - dt.timedelta(days=6)
    base = daily.where(F.col("order_date").between(F.lit(week_start), F.lit(last_sunday))).select(
        F.col("delivery_state_code").alias("_code"), F.dayofweek("order_date").alias("_dow"), F.col("orders").alias("_base")
    )
    fc = order_volume_forecast(district, horizon)
    joined = fc.join(
        base, fc["delivery_state_code"].eqNullSafe(base["_code"]) & (F.dayofweek(fc["order_date"]) == base["_dow"]), "left"
    )
    return joined.select(
        "delivery_state_code", "order_date", F.coalesce("_base", F.lit(0)).cast("double").alias("naive_orders"), "actual_orders"
    )
