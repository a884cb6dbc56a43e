"""Writing jobs: replacement semantics, restarts, incremental and streaming runs equal full rebuilds."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import duck_rows
from ordermesh import jobs
from ordermesh.config import FACT_TABLES
from ordermesh.operators import facts as FX
from ordermesh.operators import marts as M
from ordermesh.operators import quality as Q
from ordermesh.operators import sql
from ordermesh.plans import incremental, refresh
from ordermesh.sources import feeds, sinks


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pincode_dim_csv_has_header_and_keeps_nulls(spark, sf0001, tmp_path):
    t = jobs.Tables(spark, sf0001)
    dim = refresh.load_pincode_dim(t, str(tmp_path))
    assert dim.count() == t.sheet.count()
    csv = spark.read.option("header", "true").csv(str(tmp_path / "pincode_dim_csv"))
    assert csv.columns == ["pincode", "district_name", "state_name", "state_code"]
    nulls = t.sheet.where(F.col("district_name").isNull()).count()
    assert csv.where(F.col("district_name").isNull()).count() == nulls


def test_stale_feed_stops_the_run_before_any_write(spark, sf0001, tmp_path):
    t = jobs.Tables(spark, sf0001)
    with pytest.raises(Q.StaleFeedError):
        refresh.nightly_run(t, str(tmp_path), "prod", as_of=dt.date(2030, 1, 1))
    assert not os.path.exists(tmp_path / "b2c_order_facts")


def test_nightly_run_restart_changes_nothing(spark, sf0001, tmp_path):
    t = jobs.Tables(spark, sf0001)
    as_of = jobs.data_anchored_as_of(t)
    first = refresh.nightly_run(t, str(tmp_path), "prod", as_of)
    before = _rows(spark.read.parquet(str(tmp_path / "district_orders")))
    again = refresh.nightly_run(t, str(tmp_path), "prod", as_of)
    assert first == again
    assert _rows(spark.read.parquet(str(tmp_path / "district_orders"))) == before
    counts = dict(first)
    assert counts["b2c_order_facts"] == t.b2c_facts().count()


def test_incremental_refresh_equals_full_and_rerun_is_noop(spark, sf0001, tmp_path):
    t = jobs.Tables(spark, sf0001)
    root = str(tmp_path)
    latest = t.b2c_facts().agg(F.max("order_date")).first()[0]
    held = [latest - dt.timedelta(days=k) for k in range(1, 4)]
    for table in FACT_TABLES:
        refresh.write_fact(refresh.build_fact(t, table).where(~F.col("order_date").isin(held)), os.path.join(root, table), table)
    processed = incremental.refresh_missing_days(t, root)
    assert {d for _, d, _ in processed} <= set(held)
    for table in FACT_TABLES:
        full = refresh.build_fact(t, table)
        _same(sinks.read_table(spark, os.path.join(root, table), like=full), full)
    assert incremental.refresh_missing_days(t, root) == []


def test_merge_late_lines_twice_equals_full(spark, sf0001, tmp_path):
    t = jobs.Tables(spark, sf0001)
    lines = t.kept_feed("b2c")
    late = lines.where(F.col("network_order_id") > "8")
    early = lines.where(~(F.col("network_order_id") > "8") | F.col("network_order_id").isNull())
    path = str(tmp_path / "facts")
    refresh.write_fact(FX.b2c_order_facts(early, t.lookup), path, "b2c_order_facts")
    for _ in range(2):
        touched = incremental.merge_late_lines(lines, late, t.lookup, path)
        assert touched
        _same(sinks.read_table(spark, path, like=t.b2c_facts()), t.b2c_facts())


def test_backfill_twice_is_stable(spark, sf0001, tmp_path):
    t = jobs.Tables(spark, sf0001)
    stored = t.b2c_facts()
    path = str(tmp_path / "facts")
    refresh.write_fact(stored, path, "b2c_order_facts")
    incremental.backfill_stored_facts(spark, path, t.sheet, str(tmp_path / "w1"))
    once = sinks.read_table(spark, path, like=stored).checkpoint()
    incremental.backfill_stored_facts(spark, path, t.sheet, str(tmp_path / "w2"))
    _same(sinks.read_table(spark, path, like=stored), once)
    assert once.count() == stored.count()


def test_summary_records_are_json_arrays(spark, sf0001):
    import json

    feed = refresh.summary_feed(spark, sf0001).collect()
    for r in feed:
        parsed = json.loads(r["record"])
        assert parsed == [r["transactions"], r["domain_name"], r["period"], r["transactions"]]


def test_work_root_comes_from_the_session(spark):
    assert sinks.work_root(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_pincode_sheet_csv_binds_headers_by_name(spark, tmp_path):
    from ordermesh.sources.feeds import read_pincode_csv

    # A made-up export with its columns in another order and spelled as the sheet spells them.
    path = tmp_path / "sheet.csv"
    path.write_text("Statename,Pincode,Statecode,Districtname\nDelhi,110001,DL,New Delhi\nGoa,403001,,North Goa \n")
    rows = read_pincode_csv(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [("110001", "New Delhi", "Delhi", "DL"), ("403001", "North Goa ", "Goa", None)]


def test_staged_feeds_give_the_same_facts_and_prune_days(spark, sf0001, tmp_path):
    t = jobs.Tables(spark, sf0001)
    staged = jobs.Tables(spark, sf0001, staged=refresh.stage_feeds(t, str(tmp_path)))
    for table in FACT_TABLES:
        _same(refresh.build_fact(staged, table), refresh.build_fact(t, table))
    latest = t.b2c_facts().agg(F.max("order_date")).first()[0]
    week = staged.b2c_facts(latest - dt.timedelta(days=6), latest)
    plan = week._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_date" in plan
    _same(week, t.b2c_facts(latest - dt.timedelta(days=6), latest))


def test_marts_only_refresh_reads_written_facts(spark, sf0001, tmp_path):
    t = jobs.Tables(spark, sf0001)
    refresh.publish_facts(t, str(tmp_path))
    counts = dict((r["table_name"], r["rows"]) for r in refresh.marts_only_refresh(spark, sf0001, str(tmp_path)).collect())
    assert counts["district_orders"] == jobs.district_orders(spark, sf0001).count()
    assert counts["dim_districts"] == jobs.dim_districts(spark, sf0001).count()


def test_nightly_run_reports_ambiguous_pincodes(spark, sf001, tmp_path):
    t = jobs.Tables(spark, sf001)
    refresh.nightly_run(t, str(tmp_path), "prod", jobs.data_anchored_as_of(t))
    report = spark.read.parquet(str(tmp_path / "_reports" / "enrichment_guard"))
    expected = jobs.enrichment_guard(spark, sf001)
    assert report.count() == expected.count() > 0
    _same(report.select(*expected.columns), expected)


def test_rerun_over_a_changed_feed_replaces_everything(spark, sf0001, tmp_path):
    """Made-up change: the last retail days are gone from the feed at the second run."""
    folder, out = str(tmp_path / "feeds"), str(tmp_path / "published")
    names = ("b2c_order_lines", "b2b_order_lines", "voucher_order_lines", "shipment_updates", "catalogue_listings", "pincode_areas")
    as_of = jobs.data_anchored_as_of(jobs.Tables(spark, sf0001))
    for name in names:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    refresh.nightly_run(jobs.Tables(spark, folder), out, "stage", as_of)
    spark.read.parquet(f"{sf0001}/b2c_order_lines.parquet").where("created_at < '2024-07-20'").write.mode("overwrite").parquet(f"{folder}/b2c_order_lines.parquet")
    t = jobs.Tables(spark, folder)
    counts = dict(refresh.nightly_run(t, out, "stage", as_of))
    facts = t.b2c_facts()
    assert counts["b2c_order_facts"] == facts.count()
    _same(sinks.read_table(spark, f"{out}/b2c_order_facts", like=facts), facts)
    mart = M.district_orders(facts)
    _same(sinks.read_table(spark, f"{out}/district_orders", like=mart), mart)


def test_day_without_facts_is_cleared(spark, sf0001, tmp_path):
    t, path = jobs.Tables(spark, sf0001), str(tmp_path / "facts")
    facts = t.b2c_facts()
    day = facts.agg(F.max("order_date")).first()[0]
    refresh.write_fact(facts, path, "b2c_order_facts")
    sinks.replace_days(facts.limit(0), path, [day])
    assert spark.read.parquet(path).where(F.col("order_date") == day).count() == 0
    assert spark.read.parquet(path).count() == facts.where(F.col("order_date") != day).count()


def test_quality_history_accumulates(spark, sf0001, tmp_path):
    history = str(tmp_path / "history")
    days = [dt.date(2024, 7, 1), dt.date(2024, 7, 2), dt.date(2024, 7, 1)]
    for day in days:
        report = refresh.data_quality_report(spark, sf0001, day, history)
        assert {r["ord_date"] for r in report.collect()} == {day}
    assert {r["ord_date"] for r in spark.read.parquet(history).select("ord_date").distinct().collect()} == set(days)


def test_damaged_staged_file_fails_unless_skipped(spark, sf0001, tmp_path):
    """The damaged file is made up for the test."""
    t = jobs.Tables(spark, sf0001)
    paths = refresh.stage_feeds(t, str(tmp_path))
    day = next((tmp_path / "b2b").glob("order_date=*"))
    (day / "part-damaged.parquet").write_bytes(b"not a parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        jobs.Tables(spark, sf0001, staged=paths).feed("b2b").count()
    assert feeds.read_staged_feed(spark, paths["b2b"], "b2b", ignore_corrupt=True).count() > 0


def test_marts_need_no_feed(spark, sf0001, tmp_path):
    refresh.publish_facts(jobs.Tables(spark, sf0001), str(tmp_path / "facts"))
    spark.read.parquet(f"{sf0001}/pincode_areas.parquet").write.parquet(str(tmp_path / "sheet" / "pincode_areas.parquet"))
    assert refresh.marts_only_refresh(spark, str(tmp_path / "sheet"), str(tmp_path / "facts")).count() > 5
