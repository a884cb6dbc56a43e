"""Nightly jobs that write: facts, marts, the catalogue, staging and reports.

Each job writes into a folder given by the caller (or, for the ``(spark,
root)`` entry points, a new run folder under the cluster's shared checkpoint
folder) and returns what it wrote, read back from storage. Reading back cuts
the lineage: marts are built from the written facts, never by recomputing
them, and a lost executor costs at most the stage it was running.

Facts are written partitioned by ``order_date``. Every fact and mart of a
profile fully replaces its previous version; day-level jobs (ranges,
incremental refreshes, merges) replace only the days they carry.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermesh import jobs, schemas
from ordermesh.config import FACT_TABLES, PROFILES
from ordermesh.operators import dims as D
from ordermesh.operators import insights as I
from ordermesh.operators import marts as M
from ordermesh.operators import quality as Q
from ordermesh.operators import supply as SP
from ordermesh.plans.journal import Journal
from ordermesh.plans.publications import Publication, Publications, Table
from ordermesh.sources import sinks

_LOG = logging.getLogger(__name__)

FEED_OF_FACT = {
    "b2c_order_facts": "b2c",
    "b2b_order_facts": "b2b",
    "voucher_order_facts": "voucher",
    "logistics_facts": "logistics",
}

AMBIGUOUS_REPORT = os.path.join("_reports", "enrichment_guard")

# Order days that the nightly run writes and commits together.
SLICE_DAYS = 366

# Columns each day-partitioned fact is clustered on within a day.
FACT_CLUSTER = {
    "b2c_order_facts": ("delivery_state_code", "delivery_district", "consolidated_categories", "sub_category"),
    "b2b_order_facts": ("delivery_state_code", "delivery_district"),
    "voucher_order_facts": ("delivery_state_code", "delivery_district"),
    "logistics_facts": ("delivery_state_code", "delivery_district"),
}


def _counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# ------------------------------------------------------------------ facts


def build_fact(t: jobs.Tables, table: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    feed = FEED_OF_FACT[table]
    return {
        "b2c": t.b2c_facts,
        "b2b": t.b2b_facts,
        "voucher": t.voucher_facts,
        "logistics": t.logistics_facts,
    }[feed](start, end)


def write_fact(df: DataFrame, path: str, table: str, whole: bool = True) -> None:
    """Write a fact partitioned by day, clustered within each day; replace all days or only those present."""
    laid_out = sinks.day_layout(df, "order_date", *FACT_CLUSTER[table])
    if whole:
        sinks.publish(laid_out, path, partition_by="order_date")
    else:
        sinks.replace_partitions(laid_out, path)


def publish_facts(t: jobs.Tables, out: str) -> dict[str, str]:
    """Build and write the four facts under ``out``; return table name to path."""
    paths = {}
    for table in FACT_TABLES:
        path = os.path.join(out, table)
        write_fact(build_fact(t, table), path, table)
        paths[table] = path
    return paths


class FactStore:
    """Written fact tables, read back with their declared schemas; no feed is touched."""

    def __init__(self, spark: SparkSession, paths: dict[str, str]):
        self.spark = spark
        self.paths = paths

    def read(self, table: str) -> DataFrame:
        schema = T.StructType.fromDDL(schemas.FACTS[table])
        return self.spark.read.schema(schema).parquet(self.paths[table]).select(*schema.names)


# ------------------------------------------------------------------ marts


def build_mart(name: str, store: FactStore, t: jobs.Tables, mart: Callable[[str], DataFrame]) -> DataFrame:
    """One mart, dimension or insight, from written facts and from the marts that ``mart`` gives by name."""
    b2c = lambda: store.read("b2c_order_facts")
    logistics = lambda: store.read("logistics_facts")
    periods = lambda: I.Periods.of(b2c().select("order_date"))

    def growth(build, empty, daily: DataFrame) -> DataFrame:
        found = periods()
        return build(daily, found) if found else empty(daily)

    return {
        "district_orders": lambda: M.district_orders(b2c()),
        "b2b_district_orders": lambda: M.b2b_district_orders(store.read("b2b_order_facts")),
        "voucher_district_orders": lambda: M.voucher_district_orders(store.read("voucher_order_facts")),
        "logistics_district_orders": lambda: M.logistics_district_orders(logistics()),
        "monthly_district_orders": lambda: M.monthly_district_orders(*map(mart, ("district_orders", "b2b_district_orders", "voucher_district_orders", "logistics_district_orders"))),
        "dim_dates": lambda: D.dim_dates(b2c()),
        "b2b_dim_dates": lambda: D.dim_dates(store.read("b2b_order_facts")),
        "dim_districts": lambda: D.dim_districts(t.sheet),
        "logistics_providers": lambda: D.logistics_providers(logistics()),
        "logistics_monthly_providers": lambda: D.logistics_monthly_providers(mart("logistics_providers")),
        "category_orders": lambda: M.category_orders(b2c()),
        "subcategory_orders": lambda: M.subcategory_orders(b2c()),
        "logistics_category_orders": lambda: M.logistics_category_orders(logistics()),
        "dim_categories": lambda: D.dim_categories(b2c()),
        "district_growth": lambda: growth(I.district_growth, _empty_growth, mart("district_orders")),
        "subcategory_growth": lambda: growth(I.subcategory_growth, _empty_sub_growth, mart("subcategory_orders")),
        "seller_concentration": lambda: I.seller_concentration(b2c(), b2c().agg(F.max("order_date")).first()[0], t.cfg),
    }[name]()


def _empty_growth(district: DataFrame) -> DataFrame:
    return I.district_growth(district, I.Periods.placeholder()).limit(0)


def _empty_sub_growth(sub: DataFrame) -> DataFrame:
    return I.subcategory_growth(sub, I.Periods.placeholder()).limit(0)


# Order of the rows a daily mart is written in: by day, then its main lookup column.
MART_ORDER = {
    "district_orders": ("delivery_district",),
    "category_orders": ("category",),
    "subcategory_orders": ("category", "sub_category"),
    "b2b_district_orders": ("delivery_district",),
    "voucher_district_orders": ("delivery_district",),
    "logistics_district_orders": ("delivery_district",),
    "logistics_category_orders": ("category",),
}


def publish_marts(
    store: FactStore, t: jobs.Tables, names: tuple[str, ...], out: str, ready: frozenset[str] = frozenset(), record: Callable[[str, int], None] | None = None
) -> list[tuple[str, int]]:
    """Replace every named mart under ``out``; return (table, rows) in publishing order.

    Daily marts come first, and what is built on them reads them back, as it
    does marts in ``ready``, which this run has published before. They are
    rebalanced on the day and sorted by day and their main lookup column, NULLs
    last, so a dashboard's date-range read skips whole files by their
    statistics. ``record`` hears of each mart once it is written.
    """
    spark = store.spark
    counts = []
    published = set(ready)

    def mart(name: str) -> DataFrame:
        return sinks.read_table(spark, os.path.join(out, name)) if name in published else build_mart(name, store, t, mart)

    known = [n for n in names if n not in ("seller_catalogue", "monthly_providers", "pincode_dim_load")]
    for name in sorted(known, key=lambda n: n not in MART_ORDER and n != "logistics_providers"):
        df = build_mart(name, store, t, mart)
        path = os.path.join(out, name)
        if name in MART_ORDER:
            df = sinks.day_layout(df, "order_date", *MART_ORDER[name])
        sinks.publish(df, path)
        published.add(name)
        counts.append((name, sinks.read_table(spark, path).count()))
        if record:
            record(*counts[-1])
    return counts


# ------------------------------------------------------------------ pincode dimension and catalogue


def load_pincode_dim(t: jobs.Tables, out: str) -> DataFrame:
    """Replace the pincode dimension with the sheet as given, and publish Parquet and CSV copies."""
    sheet = t.sheet.select("pincode", "district_name", "state_name", "state_code")
    parquet_path = os.path.join(out, "pincode_dim")
    sinks.publish(sheet, parquet_path)
    dim = sinks.read_table(t.spark, parquet_path, like=sheet)
    sinks.write_csv(dim, os.path.join(out, "pincode_dim_csv"))
    return dim


def refresh_catalogue(t: jobs.Tables, out: str) -> list[tuple[str, int]]:
    """Replace the seller table, then rebuild the monthly provider roster from what was written."""
    seller = t.catalogue()
    seller_path = os.path.join(out, "seller_catalogue")
    sinks.publish(seller, seller_path)
    written = sinks.read_table(t.spark, seller_path, like=seller)
    roster = D.monthly_providers(written)
    roster_path = os.path.join(out, "monthly_providers")
    sinks.publish(roster, roster_path)
    return [
        ("seller_catalogue", written.count()),
        ("monthly_providers", sinks.read_table(t.spark, roster_path).count()),
    ]


# ------------------------------------------------------------------ the nightly run


def write_fact_days(t: jobs.Tables, table: str, path: str, journal: Journal, slice_days: int = SLICE_DAYS) -> int:
    """Write every day of a fact that this run has not committed, some days at a time; return the table's rows.

    A slice is journalled as soon as it is written, so an interruption costs one
    slice at most. Each of its days is replaced whole. Days that the feed no
    longer holds are cleared at the end.
    """
    feed = t.feed(FEED_OF_FACT[table], t.cfg.start_date)
    days = sorted(r[0] for r in feed.select("order_date").distinct().collect())  # one entry per calendar day
    todo = [d for d in days if d not in journal.done_days(table)]
    for at in range(0, len(todo), slice_days):
        some = todo[at : at + slice_days]
        facts = build_fact(t, table, some[0], some[-1]).where(F.col("order_date").isin(some))
        sinks.replace_days(sinks.day_layout(facts, "order_date", *FACT_CLUSTER[table]), path, some)
        written = t.spark.read.parquet(path).select(F.col("order_date").cast("date").alias("order_date")).where(F.col("order_date").isin(some))
        counts = written.groupBy("order_date").agg(F.count(F.lit(1)).alias("rows"))
        every = t.spark.createDataFrame([(d,) for d in some], "order_date date")
        journal.record_days(table, every.join(F.broadcast(counts), "order_date", "left").fillna(0, ["rows"]))  # at most slice_days rows
    if journal.run:  # an earlier run may have left days that the feed no longer holds
        sinks.clear_partitions(t.spark, path, sorted(sinks.days_held(t.spark, path) - set(days)))
    return journal.day_rows(table)


def _once(journal: Journal, unit: str, produce) -> tuple[str, int]:
    rows = journal.table_rows(unit)
    if rows is None:
        rows = int(produce())
        journal.record_table(unit, rows)
    return unit, rows


class AmbiguousPincodeError(RuntimeError):
    """Fact days met pincodes that the sheet lists more than once."""


def report_ambiguous_pincodes(t: jobs.Tables, paths: dict[str, str], out: str) -> int:
    """Write the fact days whose lookup met a pincode listed twice in the sheet; warn if there are any.

    Such pincodes resolve to no geography (the lookup keeps fact row counts
    unchanged); the report says which feeds, days and roles are affected.
    """
    facts = {FEED_OF_FACT[name]: sinks.read_table(t.spark, path) for name, path in paths.items()}
    path = os.path.join(out, AMBIGUOUS_REPORT)
    sinks.publish(Q.enrichment_guard(t.sheet, facts, t.cfg), path)
    rows = sinks.read_table(t.spark, path).count()
    if rows:
        _LOG.warning("%d fact days and roles met ambiguous pincodes; see %s", rows, path)
    return rows


def ambiguous_days(spark: SparkSession, out: str) -> dict[str, list[dt.date]]:
    """The days of each feed that a run's report on ambiguous pincodes names."""
    days: dict[str, list[dt.date]] = {}
    for r in sinks.read_table(spark, os.path.join(out, AMBIGUOUS_REPORT)).select("feed", "order_date").distinct().collect():
        days.setdefault(r["feed"], []).append(r["order_date"])  # at most one entry per feed and calendar day
    return days


def judge_days(t: jobs.Tables, paths: dict[str, str], out: str, journal: Journal, on_ambiguous: str) -> dict[str, str]:
    """The fact tables that may go on, after checking every day's pincode lookup.

    ``on_ambiguous`` says what happens to days that met a pincode listed more
    than once: ``keep`` publishes them with a warning, ``drop_day`` leaves them
    out of a copy of that feed's facts, ``stop`` ends the run. Days of other
    feeds are not touched, and facts without such days are not copied.
    """
    if on_ambiguous not in ("keep", "drop_day", "stop"):
        raise ValueError(f"unknown choice {on_ambiguous!r}")
    _, found = _once(journal, "enrichment_guard_report", lambda: report_ambiguous_pincodes(t, paths, out))
    if on_ambiguous == "keep" or not found:
        return paths
    if on_ambiguous == "stop":
        journal.finish()  # the next run has to build these days again, with a mended sheet
        raise AmbiguousPincodeError(f"{found} fact days and roles met ambiguous pincodes; see {os.path.join(out, AMBIGUOUS_REPORT)}")
    days, kept = ambiguous_days(t.spark, out), dict(paths)
    for table, path in paths.items():
        if withheld := days.get(FEED_OF_FACT[table]):
            kept[table] = os.path.join(out, "_unambiguous", table)
            rest = FactStore(t.spark, paths).read(table).where(~F.col("order_date").isin(withheld))
            _once(journal, f"{table}_unambiguous", lambda: write_fact(rest, kept[table], table) or FactStore(t.spark, kept).read(table).count())
    return kept


def nightly_run(t: jobs.Tables, out: str, profile: str = "prod", as_of: dt.date | None = None, on_ambiguous: str = "keep") -> list[tuple[str, int]]:
    """Gate on feed freshness, then build every fact and mart of ``profile`` under ``out``.

    Raises :class:`ordermesh.operators.quality.StaleFeedError` before any
    write when a feed has no rows in the checked month. Completed fact days
    and tables are journalled in ``out``. After an interruption, running again
    into the same folder skips them; after a finished run, it replaces every
    table with what the feeds hold now. ``on_ambiguous`` is that of
    :func:`judge_days`.
    """
    return [(name, table.rows) for name, table in _night(t, out, profile, as_of, on_ambiguous).items()]


def _night(t: jobs.Tables, out: str, profile: str, as_of: dt.date | None, on_ambiguous: str) -> dict[str, Table]:
    Q.require_fresh(jobs.freshness_of(t, as_of or dt.date.today()))
    journal = Journal(t.spark, out)
    built = {table: os.path.join(out, table) for table in FACT_TABLES}
    counts = {table: write_fact_days(t, table, built[table], journal) for table in FACT_TABLES}
    paths = judge_days(t, built, out, journal, on_ambiguous)
    counts |= {table: journal.table_rows(f"{table}_unambiguous") for table in FACT_TABLES if paths[table] != built[table]}
    counts |= [_once(journal, "pincode_dim_load", lambda: load_pincode_dim(t, out).count())]
    if journal.table_rows("seller_catalogue") is None or journal.table_rows("monthly_providers") is None:
        for unit, rows in refresh_catalogue(t, out):
            if journal.table_rows(unit) is None:
                journal.record_table(unit, rows)
    counts |= {u: journal.table_rows(u) for u in ("seller_catalogue", "monthly_providers")}
    marts = PROFILES[profile].marts
    pending = tuple(n for n in marts if journal.table_rows(n) is None)
    publish_marts(FactStore(t.spark, paths), t, pending, out, frozenset(marts) - set(pending), journal.record_table)
    counts |= {n: journal.table_rows(n) for n in marts}
    journal.finish()
    folders = paths | {"pincode_dim_load": os.path.join(out, "pincode_dim")}
    return {name: Table(folders.get(name, os.path.join(out, name)), rows) for name, rows in counts.items()}


def publish_night(t: jobs.Tables, location: str, profile: str = "prod", as_of: dt.date | None = None, on_ambiguous: str = "stop") -> Publication:
    """Build all tables of a night, then show them to the readers of ``location`` at once.

    Until then, and if the night fails or stops midway, readers keep the whole
    previous set. Running again for the same ``as_of`` resumes a stopped night.
    Days with ambiguous pincodes stop the night unless ``on_ambiguous`` says otherwise.
    """
    as_of = as_of or dt.date.today()
    store = Publications(t.spark, location)
    return store.publish(as_of.isoformat(), _night(t, store.folder(as_of.isoformat()), profile, as_of, on_ambiguous))


def rebuild_marts(t: jobs.Tables, facts_root: str, out: str, profile: str = "prod") -> list[tuple[str, int]]:
    """Rebuild and publish the marts of ``profile`` from facts already written under ``facts_root``."""
    paths = {name: os.path.join(facts_root, name) for name in FACT_TABLES}
    store = FactStore(t.spark, paths)
    return publish_marts(store, t, PROFILES[profile].marts, out)


# ------------------------------------------------------------------ entry points over a table folder


def full_refresh_etl(spark: SparkSession, root: str, profile: str = "prod", as_of: dt.date | None = None, location: str | None = None) -> DataFrame:
    """The nightly run over ``root``: (table_name, rows) of every table published.

    Without ``as_of`` the run date is the morning after the latest retail
    order day, as for a nightly run over this data. The tables appear together
    at ``location``, by default a new one; days with ambiguous pincodes are
    published and reported.
    """
    t = jobs.Tables(spark, root)
    published = publish_night(t, location or sinks.run_folder(spark, "full_refresh_etl"), profile, as_of or jobs.data_anchored_as_of(t), "keep")
    return _counts_frame(spark, [(name, table.rows) for name, table in published.tables.items()])


def published_days(t: jobs.Tables, location: str, on_ambiguous: str = "stop") -> DataFrame:
    """Publish the four fact tables at ``location`` and report every day: (feed, order_date, fact_rows, withheld, published_rows).

    Days that met a pincode listed more than once in the sheet are withheld, or
    stop the run before anything is published (see :func:`judge_days`).
    """
    store = Publications(t.spark, location)
    out = store.folder("facts")
    journal = Journal(t.spark, out)
    built = {table: os.path.join(out, table) for table in FACT_TABLES}
    for table, path in built.items():
        write_fact_days(t, table, path, journal)
    paths = judge_days(t, built, out, journal, on_ambiguous)
    journal.finish()

    def days(folders: dict[str, str]) -> DataFrame:
        return Q.feed_day_counts({FEED_OF_FACT[table]: FactStore(t.spark, folders).read(table) for table in folders})

    after = days(paths).withColumnRenamed("rows", "published_rows")
    report = days(built).join(after, ["feed", "order_date"], "left").fillna(0, ["published_rows"]).checkpoint()
    rows = {r["feed"]: r["n"] for r in report.groupBy("feed").agg(F.sum("published_rows").alias("n")).collect()}
    store.publish("facts", {table: Table(path, rows.get(FEED_OF_FACT[table], 0)) for table, path in paths.items()})
    return report.select("feed", "order_date", F.col("rows").alias("fact_rows"), (F.col("published_rows") == 0).alias("withheld"), "published_rows")


def withhold_ambiguous_days(spark: SparkSession, root: str, location: str | None = None, on_ambiguous: str = "drop_day") -> DataFrame:
    """Publish the facts of ``root`` without the days whose pincode lookup was ambiguous; one row per feed and day."""
    return published_days(jobs.Tables(spark, root), location or sinks.run_folder(spark, "withhold_ambiguous_days"), on_ambiguous)


def marts_only_refresh(spark: SparkSession, root: str, facts_root: str, profile: str = "prod") -> DataFrame:
    """Rebuild the marts of ``profile`` from the facts an earlier run wrote under ``facts_root``.

    No feed is read again; ``root`` supplies only the pincode sheet, which the
    district dimension is built from.
    """
    t = jobs.Tables(spark, root)
    out = sinks.run_folder(spark, "marts_only_refresh")
    return _counts_frame(spark, rebuild_marts(t, facts_root, out, profile))


def catalogue_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replace the seller table and the monthly provider roster; (table_name, rows) of each."""
    t = jobs.Tables(spark, root)
    return _counts_frame(spark, refresh_catalogue(t, sinks.run_folder(spark, "catalogue_refresh")))


def pincode_dim_load(spark: SparkSession, root: str) -> DataFrame:
    """The pincode dimension as loaded (read back from its Parquet copy)."""
    t = jobs.Tables(spark, root)
    return load_pincode_dim(t, sinks.run_folder(spark, "pincode_dim_load"))


def stage_feeds(t: jobs.Tables, out: str) -> dict[str, str]:
    """Land each raw feed unchanged, one folder per feed and day, from the start date on."""
    paths = {}
    for feed in jobs.ORDER_FEEDS:
        rows = t.feed(feed, t.cfg.start_date)
        path = os.path.join(out, feed)
        sinks.publish(sinks.day_layout(rows), path, partition_by="order_date")
        paths[feed] = path
    return paths


def staged_counts(spark: SparkSession, paths: dict[str, str], ignore_corrupt: bool = False) -> DataFrame:
    """Rows per (feed, day) read back from staged folders; ``ignore_corrupt`` skips unreadable files instead of failing."""
    parts = []
    for feed, path in paths.items():
        staged = spark.read.option("ignoreCorruptFiles", str(ignore_corrupt).lower()).parquet(path)
        parts.append(
            staged.groupBy("order_date").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(feed).alias("feed"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", F.col("order_date").cast("date").alias("order_date"), "rows")


def stage_raw_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Stage every feed by day and report the rows each feed and day received."""
    t = jobs.Tables(spark, root)
    return staged_counts(spark, stage_feeds(t, sinks.run_folder(spark, "stage_raw_feeds")), ignore_corrupt=True)


def load_manifest(spark: SparkSession, root: str, version: str = "unversioned") -> DataFrame:
    """Stage the feeds and build the facts, then record rows per feed, day and layer with the run version."""
    t = jobs.Tables(spark, root)
    run = sinks.run_folder(spark, "load_manifest")
    raw = staged_counts(spark, stage_feeds(t, os.path.join(run, "staged")))
    manifest = Q.load_manifest(raw, jobs.fact_day_counts(t), version)
    path = os.path.join(run, "manifest")
    manifest.write.mode("append").parquet(path)
    return sinks.read_table(spark, path, like=manifest)


def b2c_order_facts_range(
    spark: SparkSession, root: str, from_day: dt.date | None = None, to_day: dt.date | None = None, target: str | None = None
) -> DataFrame:
    """Retail facts of ``[from_day, to_day]`` only, written by replacing just those days.

    Without a range, the last 28 days up to the latest retail order day are
    rebuilt. Lines outside the range are read only as far as their day.
    ``target`` is the fact table to write into, by default a new one.
    """
    t = jobs.Tables(spark, root)
    if to_day is None:
        to_day = jobs.latest_b2c_day(t) or dt.date.today()
    if from_day is None:
        from_day = to_day - dt.timedelta(days=27)
    facts = t.b2c_facts(from_day, to_day)
    path = target or os.path.join(sinks.run_folder(spark, "b2c_order_facts_range"), "b2c_order_facts")
    days = [from_day + dt.timedelta(days=k) for k in range((to_day - from_day).days + 1)]
    sinks.replace_days(sinks.day_layout(facts, "order_date", *FACT_CLUSTER["b2c_order_facts"]), path, days)
    return sinks.read_table(spark, path, like=facts).where(F.col("order_date").between(from_day, to_day))


def write_clustered_facts(spark: SparkSession, root: str) -> DataFrame:
    """Write the retail facts by day, clustered by geography and category within each day; read them back."""
    t = jobs.Tables(spark, root)
    facts = t.b2c_facts()
    path = os.path.join(sinks.run_folder(spark, "write_clustered_facts"), "b2c_order_facts")
    write_fact(facts, path, "b2c_order_facts")
    return sinks.read_table(spark, path, like=facts)


# ------------------------------------------------------------------ reports that write


def summary_feed(spark: SparkSession, root: str) -> DataFrame:
    """Monthly transactions per domain, published as JSON records in a folder."""
    feed = jobs.summary_feed(spark, root).checkpoint()
    sinks.write_json_records(feed, "record", os.path.join(sinks.run_folder(spark, "summary_feed"), "records"))
    return feed


def data_quality_history(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """The quality counters of every order day, put into ``history`` (by default a new one); days it lacks stay there."""
    hist = jobs.data_quality_history(spark, root)
    path = history or os.path.join(sinks.run_folder(spark, "data_quality"), "history")
    sinks.replace_partitions(hist, path, "ord_date")
    return sinks.read_table(spark, path, like=hist)


def data_quality_report(spark: SparkSession, root: str, report_day: dt.date | None = None, history: str | None = None) -> DataFrame:
    """One day's counters, put into ``history`` (by default a new one) in place of an earlier report of that day.

    Other days of the history stay as they are and are not returned.
    """
    day = jobs.day_to_report(jobs.Tables(spark, root), report_day)
    report = jobs.data_quality_report(spark, root, day)
    history = history or os.path.join(sinks.run_folder(spark, "data_quality"), "history")
    sinks.replace_partitions(report, history, "ord_date")
    return sinks.read_table(spark, history, like=report).where(F.col("ord_date") == F.lit(day))


def data_quality_trend(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Missing-value shares per day against the four weeks before, from ``history`` after putting the feed's days into it."""
    return SP.data_quality_trend(data_quality_history(spark, root, history))


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Dropped raw rows with their reasons, written to a quarantine folder per feed."""
    rejected = jobs.rejected_lines(spark, root)
    path = os.path.join(sinks.run_folder(spark, "quarantine"), "rejected_lines")
    rejected.write.mode("overwrite").partitionBy("feed").parquet(path)
    return sinks.read_table(spark, path, like=rejected)
