"""Publishing sets of tables at once, taking them back and holding days back; deliveries are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermesh import jobs
from ordermesh.operators import quality as Q
from ordermesh.operators.rows import count_changes
from ordermesh.plans import publications, refresh
from ordermesh.plans.publications import Publications, Table


@pytest.fixture
def shortened(spark, sf0001, tmp_path):
    """The raw tables, but with a retail feed that ends before the last week."""
    folder = str(tmp_path / "delivery")
    spark.read.parquet(f"{sf0001}/b2c_order_lines.parquet").where("created_at < '2024-07-25'").write.parquet(f"{folder}/b2c_order_lines.parquet")
    return jobs.Tables(spark, sf0001, roots={"b2c_order_lines": folder})


@pytest.fixture
def ambiguous(spark, sf0001, tmp_path):
    """The raw tables with a sheet that lists one pincode of the facts a second time."""
    t, folder = jobs.Tables(spark, sf0001), str(tmp_path / "ambiguous")
    used = t.b2c_facts().where("delivery_state IS NOT NULL").agg(F.min("delivery_pincode")).first()[0]
    t.sheet.unionByName(t.sheet.where(F.col("pincode") == used)).write.parquet(f"{folder}/pincode_areas.parquet")
    return jobs.Tables(spark, sf0001, roots={"pincode_areas": folder})


def rows(df):
    return sorted(map(str, df.collect()))


def test_changes_count_every_copy_and_match_nulls(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "a"), (None, None)], "k int, v string")
    after = spark.createDataFrame([(1, None), (2, "b"), (2, "b"), (None, None)], "k int, v string")
    assert tuple(count_changes(before, after).first()) == (2, 2)
    assert tuple(count_changes(before, before).first()) == (0, 0)
    assert tuple(count_changes(before.limit(0), before.limit(0)).first()) == (0, 0)


def test_only_changed_days_are_compared_row_by_row(spark, tmp_path, monkeypatch):
    store, day = Publications(spark, str(tmp_path)), lambda n: dt.date(2024, 1, n) if n else None
    versions = {"old": [(day(1), "a"), (day(1), "a"), (day(2), None), (None, "x"), (day(4), "e")], "new": [(day(1), "a"), (day(1), "a"), (day(2), "b"), (day(2), "b"), (None, "x"), (None, "x")]}
    sets = []
    for night, lines in versions.items():
        spark.createDataFrame(lines, "order_date date, v string").write.parquet(f"{tmp_path}/{night}")
        sets.append(store.publish(night, {"lines": Table(f"{tmp_path}/{night}", len(lines))}))
    compared = []
    monkeypatch.setattr(publications, "count_changes", lambda before, after: compared.append((before, after)) or count_changes(before, after))
    assert [tuple(r) for r in store.changes(*sets).collect()] == [("lines", 6, 3, 2)]
    assert {r["order_date"] for df in compared[0] for r in df.collect()} == {day(2), day(4), None}


def test_a_night_replaces_all_tables_at_once_and_can_be_taken_back(spark, sf0001, shortened, tmp_path, monkeypatch):
    t, location = jobs.Tables(spark, sf0001), str(tmp_path / "published")
    as_of, store = jobs.data_anchored_as_of(t), Publications(spark, location)
    first = refresh.publish_night(shortened, location, "prod", as_of, "keep")
    facts, marts = rows(store.read("b2c_order_facts")), rows(store.read("district_orders"))
    assert facts == rows(shortened.b2c_facts())

    def stopped(*args):
        raise RuntimeError("made-up interruption before the marts")

    with monkeypatch.context() as m:
        m.setattr(refresh, "publish_marts", stopped)
        with pytest.raises(RuntimeError):
            refresh.publish_night(t, location, "prod", as_of, "keep")
    assert store.current().number == first.number
    assert rows(store.read("b2c_order_facts")) == facts and rows(store.read("district_orders")) == marts

    second = refresh.publish_night(t, location, "prod", as_of, "keep")
    assert rows(store.read("b2c_order_facts")) == rows(t.b2c_facts())
    changes = {r["table_name"]: r for r in store.changes(first, second).collect()}
    assert set(changes) == set(second.tables)
    for name, r in changes.items():
        assert r["rows"] == store.read(name).count() if name != "pincode_dim_load" else r["rows_added"] == 0
        assert r["rows"] - r["rows_added"] + r["rows_removed"] == first.tables[name].rows
    assert changes["b2c_order_facts"]["rows_added"] > 0 == changes["logistics_facts"]["rows_added"]

    assert store.take_back().tables == first.tables
    assert rows(store.read("b2c_order_facts")) == facts and rows(store.read("district_orders")) == marts
    with pytest.raises(ValueError):
        store.take_back()


def test_taking_back_twice_reaches_the_set_before(spark, tmp_path):
    store = Publications(spark, str(tmp_path))
    sets = [store.publish(f"night {n}", {"dim": Table(f"/{n}", n)}) for n in range(3)]
    assert store.take_back().tables == sets[1].tables
    assert store.take_back().tables == sets[0].tables
    assert store.publish("night 4", {"dim": Table("/4", 4)}).follows == 5
    assert store.take_back().tables == sets[0].tables


def test_days_with_ambiguous_pincodes_stop_the_run_or_are_withheld(spark, ambiguous, tmp_path):
    t, location = ambiguous, str(tmp_path / "facts")
    with pytest.raises(refresh.AmbiguousPincodeError):
        refresh.published_days(t, location)
    store = Publications(spark, location)
    assert store.current() is None
    refresh.published_days(t, location, "keep")
    days = refresh.published_days(t, location, "drop_day").collect()
    guard = {(r["feed"], r["order_date"]) for r in Q.enrichment_guard(t.sheet, {f: t.facts(f) for f in jobs.ORDER_FEEDS}, t.cfg).collect()}
    assert guard and {(r["feed"], r["order_date"]) for r in days if r["withheld"]} == guard
    counts = {(r["feed"], r["order_date"]): r["rows"] for r in jobs.fact_day_counts(t).collect()}
    assert {(r["feed"], r["order_date"]): r["fact_rows"] for r in days} == counts
    assert all(r["published_rows"] == (0 if r["withheld"] else r["fact_rows"]) for r in days)
    for table, feed in refresh.FEED_OF_FACT.items():
        held = {r["order_date"] for r in store.read(table).select("order_date").distinct().collect()}
        assert held == {d for f, d in counts if f == feed and (f, d) not in guard}


def test_a_stopped_night_starts_anew_once_the_sheet_is_mended(spark, sf0001, ambiguous, tmp_path):
    t, location = jobs.Tables(spark, sf0001), str(tmp_path / "published")
    as_of = jobs.data_anchored_as_of(t)
    with pytest.raises(refresh.AmbiguousPincodeError):
        refresh.publish_night(ambiguous, location, "prod", as_of)
    published = refresh.publish_night(t, location, "prod", as_of)
    assert published.number == 1
    assert rows(Publications(spark, location).read("b2c_order_facts")) == rows(t.b2c_facts())
