"""Files taken in once and changed days found by themselves; deliveries are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermesh import jobs, schemas
from ordermesh.operators import marts as M
from ordermesh.plans import incremental
from ordermesh.plans.intake import Intake


def rows(df):
    return sorted(map(str, df.collect()))


def deliver(t, landing, feed, condition):
    t.raw(schemas.FEED_TABLES[feed]).where(condition).coalesce(1).write.mode("append").parquet(landing[feed])


def test_files_are_taken_in_once(spark, sf0001, tmp_path, monkeypatch):
    t, landing = jobs.Tables(spark, sf0001), {f: str(tmp_path / "landing" / f) for f in ("b2c", "voucher")}
    intake = Intake(spark, str(tmp_path / "staged"))
    deliver(t, landing, "b2c", "created_at < '2024-03-01'")
    deliver(t, landing, "voucher", "created_date < '2024-03-01'")
    assert intake.take_in(landing) == 2
    deliver(t, landing, "b2c", "created_at >= '2024-03-01' OR created_at IS NULL")
    deliver(t, landing, "voucher", "created_date >= '2024-03-01' OR created_date IS NULL")

    stage, calls = Intake._stage, []

    def stopped(self, feed, *rest):
        calls.append(feed)
        if len(calls) == 2:
            raise RuntimeError("made-up interruption between two feeds")
        stage(self, feed, *rest)

    with monkeypatch.context() as m:
        m.setattr(Intake, "_stage", stopped)
        with pytest.raises(RuntimeError):
            intake.take_in(landing)
    assert intake.take_in(landing) == 1
    assert intake.take_in(landing) == 0
    log = intake.files().collect()
    assert len(log) == len({r["file"] for r in log}) == 4

    staged = jobs.Tables(spark, sf0001, staged=intake.staged())
    for feed in landing:
        assert sum(r["rows_read"] for r in log if r["feed"] == feed) == t.raw(schemas.FEED_TABLES[feed]).count()
        assert rows(staged.feed(feed)) == rows(t.feed(feed, t.cfg.start_date))
        assert sum(r["rows_staged"] for r in log if r["feed"] == feed) == staged.feed(feed).count()
    assert rows(staged.b2c_facts()) == rows(t.b2c_facts())
    assert staged.feed("b2b").count() == 0  # nothing was ever delivered


def test_fingerprints_see_copies_and_nulls_but_not_order(spark):
    day = dt.date(2024, 1, 1)
    prints = lambda *lines: [tuple(r) for r in incremental.day_fingerprints(spark.createDataFrame([(*v, day) for v in lines], "a string, b string, order_date date")).collect()]
    assert prints(("x", None), ("y", "z")) == prints(("y", "z"), ("x", None))
    assert prints(("x", None)) != prints((None, "x"))
    assert prints(("x", "y")) != prints(("x", "y"), ("x", "y"))


def test_changed_days_are_found_and_rebuilt(spark, sf0001, tmp_path):
    t, location = jobs.Tables(spark, sf0001), str(tmp_path / "tables")
    late, gone = dt.date(2023, 11, 15), dt.date(2024, 7, 9)
    earlier = str(tmp_path / "earlier")
    lines = t.raw("b2c_order_lines")
    # Earlier, the feed lacked the afternoon of one day and still held a day that is gone now.
    lines.where(~F.coalesce(F.col("created_at") >= "2023-11-15T12", F.lit(False)) | (F.col("created_at") >= "2023-11-16")).write.parquet(f"{earlier}/b2c_order_lines.parquet")
    incremental.refresh_changed_days(jobs.Tables(spark, sf0001, roots={"b2c_order_lines": earlier}), location)
    now = str(tmp_path / "now")
    lines.where(F.coalesce(~F.col("created_at").startswith(gone.isoformat()), F.lit(True))).write.parquet(f"{now}/b2c_order_lines.parquet")
    t = jobs.Tables(spark, sf0001, roots={"b2c_order_lines": now})
    found = incremental.changed_days_refresh(t, location).collect()
    assert {(r["table_name"], r["period_start"]) for r in found} == {
        *((name, d) for name in ("b2c_order_facts", *incremental.DAILY_MARTS) for d in (late, gone)),
        ("monthly_district_orders", late.replace(day=1)),
        ("monthly_district_orders", gone.replace(day=1)),
    }
    assert all((r["rows"] == 0) == (r["period_start"] == gone) for r in found)
    facts = t.b2c_facts()
    monthly = M.monthly_district_orders(M.district_orders(facts), M.b2b_district_orders(t.b2b_facts()), M.voucher_district_orders(t.voucher_facts()), M.logistics_district_orders(t.logistics_facts()))
    for name, expected in {"b2c_order_facts": facts, "subcategory_orders": M.subcategory_orders(facts), "monthly_district_orders": monthly}.items():
        assert rows(spark.read.parquet(f"{location}/{name}").select(*expected.columns)) == rows(expected)
    assert incremental.changed_days_refresh(t, location).count() == 0
