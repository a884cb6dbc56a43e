"""Day-level maintenance of written facts: missing days, late lines, geography backfill.

Every job here replaces whole day partitions with dynamic partition
overwrite, computing each day from all of that day's lines, so its result
equals a full rebuild restricted to those days, and running it twice changes
nothing. Day lists are small (one entry per calendar day) and are the only
thing these jobs bring to the driver.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh import jobs
from ordermesh.config import DEFAULT, FACT_TABLES, EtlConfig
from ordermesh.operators import facts as FX
from ordermesh.operators import marts as M
from ordermesh.operators.geo import PincodeLookup, sized_broadcast, spread_null_key, unique_pincode_rows
from ordermesh.operators.rows import day_fingerprints
from ordermesh.plans.refresh import FACT_CLUSTER, FEED_OF_FACT, MART_ORDER, FactStore, build_fact, write_fact
from ordermesh.sources import sinks


def written_days(spark: SparkSession, path: str) -> DataFrame:
    """Distinct ``order_date`` values of a day-partitioned table (none if it does not exist yet)."""
    try:
        return spark.read.parquet(path).select(F.col("order_date").cast("date").alias("order_date")).distinct()
    except AnalysisException:
        return spark.createDataFrame([], "order_date date")


def _day_list(df: DataFrame) -> list[dt.date]:
    return sorted(r[0] for r in df.collect() if r[0] is not None)


def refresh_missing_days(
    t: jobs.Tables, facts_root: str, redo_days: tuple[dt.date, ...] = ()
) -> list[tuple[str, dt.date, int]]:
    """Build and write the fact days that the feeds hold but the written facts lack, plus ``redo_days``.

    Returns (feed, order_date, rows) for every processed day that yields fact rows.
    """
    spark = t.spark
    out: list[tuple[str, dt.date, int]] = []
    for table in FACT_TABLES:
        feed = FEED_OF_FACT[table]
        path = os.path.join(facts_root, table)
        available = t.feed(feed, t.cfg.start_date).select("order_date").distinct()
        missing = available.join(sized_broadcast(written_days(spark, path), t.cfg.broadcast_row_limit), "order_date", "left_anti")
        days = sorted(set(_day_list(missing)) | set(redo_days))
        if not days:
            continue
        facts = build_fact(t, table).where(F.col("order_date").isin(days))
        sinks.replace_days(sinks.day_layout(facts, "order_date", *FACT_CLUSTER[table]), path, days)
        counts = (
            spark.read.parquet(path)
            .where(F.col("order_date").isin(days))
            .groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("rows"))
            .collect()
        )
        out += [(feed, r["order_date"], int(r["rows"])) for r in counts]
    return out


def incremental_day_refresh(t: jobs.Tables, facts_root: str, redo_days: tuple[dt.date, ...] = ()) -> DataFrame:
    rows = refresh_missing_days(t, facts_root, redo_days)
    return t.spark.createDataFrame(rows, "feed string, order_date date, rows bigint")


def merge_late_lines(
    all_lines: DataFrame,
    late_lines: DataFrame,
    lookup: PincodeLookup,
    facts_path: str,
    cfg: EtlConfig = DEFAULT,
) -> list[dt.date]:
    """Recompute and replace every retail fact day that a late line maps to; return those days.

    ``all_lines`` is the raw retail feed as it stands now (earlier and late
    lines together) and ``late_lines`` the newly arrived ones, both with
    ``order_date`` from :func:`ordermesh.sources.feeds.read_feed`. Each touched
    day is rebuilt from all of its lines, so merging the same batch again
    writes the same rows.
    """
    touched = _day_list(FX.kept_order_lines(late_lines, cfg).select("order_date").distinct())
    if touched:
        day_lines = all_lines.where(F.col("order_date").isin(touched))
        write_fact(FX.b2c_order_facts(day_lines, lookup, cfg), facts_path, "b2c_order_facts", whole=False)
    return touched


# Daily marts of the retail facts that are kept current day by day.
DAILY_MARTS = {"district_orders": M.district_orders, "category_orders": M.category_orders, "subcategory_orders": M.subcategory_orders}
FINGERPRINTS = "run int, order_date date, lines bigint, total decimal(38,0), mixed bigint"


def refresh_changed_days(t: jobs.Tables, location: str) -> list[tuple[str, dt.date, int]]:
    """Rebuild what depends on retail days whose lines changed, from facts to daily and monthly marts at ``location``.

    Nobody names the days: each day's lines are compared with a fingerprint
    stored by the last refresh. Returns (table, first day of the day or month,
    its rows) for everything rewritten. Fingerprints are stored last, so a
    refresh that stops midway is done again. The first refresh builds all days.
    """
    spark, log = t.spark, os.path.join(location, "_fingerprints")
    now = day_fingerprints(FX.kept_order_lines(t.kept_feed("b2c"), t.cfg)).checkpoint()
    try:
        stored = spark.read.schema(FINGERPRINTS).parquet(log)
    except AnalysisException:
        stored = spark.createDataFrame([], FINGERPRINTS)
    print_of = lambda: F.struct("lines", "total", "mixed")
    before = stored.groupBy("order_date").agg(F.max_by(print_of(), "run").alias("old"))
    both = now.select("order_date", print_of().alias("new")).join(before, "order_date", "full")
    gone = F.col("new").isNull() & (F.col("old.lines") == 0)
    changed = both.where(~F.col("new").eqNullSafe(F.col("old")) & ~gone).checkpoint()
    days = _day_list(changed.select("order_date"))  # calendar days
    if not days:
        return []

    facts_path = os.path.join(location, "b2c_order_facts")
    facts = build_fact(t, "b2c_order_facts", days[0], days[-1]).where(F.col("order_date").isin(days))
    sinks.replace_days(sinks.day_layout(facts, "order_date", *FACT_CLUSTER["b2c_order_facts"]), facts_path, days)
    written = FactStore(spark, {"b2c_order_facts": facts_path}).read("b2c_order_facts").where(F.col("order_date").isin(days))
    for name, mart in DAILY_MARTS.items():
        sinks.replace_days(sinks.day_layout(mart(written), "order_date", *MART_ORDER[name]), os.path.join(location, name), days)

    months = sorted({d.replace(day=1) for d in days})
    end = (months[-1] + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    in_months = lambda df: df.where(F.trunc("order_date", "month").isin(months))
    monthly = M.monthly_district_orders(
        in_months(spark.read.parquet(os.path.join(location, "district_orders"))),
        M.b2b_district_orders(in_months(t.b2b_facts(months[0], end))),
        M.voucher_district_orders(in_months(t.voucher_facts(months[0], end))),
        M.logistics_district_orders(in_months(t.logistics_facts(months[0], end))),
    ).withColumn("month_start", F.make_date("order_year", "order_month", F.lit(1)))
    sinks.replace_days(monthly.hint("rebalance", "month_start"), os.path.join(location, "monthly_district_orders"), months, "month_start")

    out = []
    for name, column, periods in (("b2c_order_facts", "order_date", days), *((m, "order_date", days) for m in DAILY_MARTS), ("monthly_district_orders", "month_start", months)):
        table = spark.read.parquet(os.path.join(location, name)).where(F.col(column).isin(periods))
        rows = {r[0]: r[1] for r in table.groupBy(F.col(column).cast("date")).count().collect()}
        out += [(name, p, rows.get(p, 0)) for p in periods]
    none = F.lit(0)
    run = (stored.agg(F.max("run")).first()[0] or 0) + 1
    fingerprints = changed.select(F.lit(run).alias("run"), "order_date", *(F.coalesce(F.col(f"new.{c}"), none.cast(k)).alias(c) for c, k in (("lines", "bigint"), ("total", "decimal(38,0)"), ("mixed", "bigint"))))
    fingerprints.coalesce(1).write.mode("append").parquet(log)
    return out


def changed_days_refresh(t: jobs.Tables, location: str) -> DataFrame:
    """What :func:`refresh_changed_days` rewrote."""
    return t.spark.createDataFrame(refresh_changed_days(t, location), "table_name string, period_start date, rows bigint")


GEO_ROLES = {
    "delivery": ("delivery_pincode", ("delivery_district", "delivery_state", "delivery_state_code")),
    "seller": ("seller_pincode", ("seller_district", "seller_state", "seller_state_code")),
}


def backfill_geography(stored: DataFrame, sheet: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Re-apply the sheet to stored retail facts where it gives a complete, unambiguous match.

    Per role, a non-empty stored pincode that matches exactly one distinct
    sheet row with both a state and a district name takes that row's
    district, state and code; every other row keeps its stored values.
    """
    complete = unique_pincode_rows(sheet).where(F.col("state_name").isNotNull() & F.col("district_name").isNotNull())
    complete = sized_broadcast(complete, cfg.broadcast_row_limit)
    out = stored
    for role, (pin, (district, state, code)) in GEO_ROLES.items():
        key = f"_bf_{role}"
        side = complete.select(
            F.col("pincode").alias(key),
            F.col("district_name").alias(f"{key}_d"),
            F.col("state_name").alias(f"{key}_s"),
            F.col("state_code").alias(f"{key}_c"),
        )
        joined = out.withColumn(key, spread_null_key(F.when(F.col(pin) != "", F.col(pin)), out)).join(side, key, "left")
        hit = F.col(f"{key}_s").isNotNull()
        out = (
            joined.withColumn(district, F.when(hit, F.col(f"{key}_d")).otherwise(F.col(district)))
            .withColumn(state, F.when(hit, F.col(f"{key}_s")).otherwise(F.col(state)))
            .withColumn(code, F.when(hit, F.col(f"{key}_c")).otherwise(F.col(code)))
            .drop(key, f"{key}_d", f"{key}_s", f"{key}_c")
        )
    return out.select(*stored.columns)


def backfill_stored_facts(
    spark: SparkSession,
    facts_path: str,
    sheet: DataFrame,
    work_folder: str,
    days: tuple[dt.date, ...] | None = None,
    cfg: EtlConfig = DEFAULT,
) -> None:
    """Backfill the retail facts stored at ``facts_path`` in place, all days or only ``days``.

    The backfilled rows are first written to ``work_folder`` (a path Spark
    is not reading), then copied over the stored days with dynamic partition
    overwrite, so the stored facts are never read and overwritten by the same
    job and a failure leaves them as they were.
    """
    stored = spark.read.parquet(facts_path)
    if days is not None:
        stored = stored.where(F.col("order_date").isin(list(days)))
    staged_path = os.path.join(work_folder, "backfilled")
    sinks.publish(backfill_geography(stored, sheet, cfg), staged_path, partition_by="order_date")
    staged = spark.read.parquet(staged_path)
    write_fact(staged.select(*stored.columns), facts_path, "b2c_order_facts", whole=False)
