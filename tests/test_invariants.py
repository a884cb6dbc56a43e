"""Invariants between layers: row counts, conserved items, monthly and daily totals."""

from pyspark.sql import functions as F

from ordermesh import jobs
from ordermesh.operators import marts as M


def test_lookup_keeps_fact_row_count(spark, sf001):
    t = jobs.Tables(spark, sf001)
    facts = t.b2c_facts()
    keys = t.kept_feed("b2c").where(F.col("seller_np").isNotNull()).where(
        ~F.col("seller_np").isin(list(t.cfg.excluded_sellers))
    ).select("order_date", "network_order_id", "sub_category").distinct()
    assert facts.count() == keys.count()


def test_items_conserved_from_fact_to_mart(spark, sf001):
    t = jobs.Tables(spark, sf001)
    facts = t.b2c_facts()
    total = facts.agg(F.sum("total_items")).first()[0]
    assert M.district_orders(facts).agg(F.sum("total_items")).first()[0] == total
    assert M.subcategory_orders(facts).agg(F.sum("total_items")).first()[0] == total


def test_monthly_totals_equal_daily_totals(spark, sf001):
    monthly = jobs.monthly_district_orders(spark, sf001)
    got = {r[0]: r[1] for r in monthly.groupBy("sub_domain").agg(F.sum("total_orders_delivered")).collect()}
    daily = {
        "B2C": jobs.district_orders(spark, sf001),
        "B2B": jobs.b2b_district_orders(spark, sf001),
        "Voucher": jobs.voucher_district_orders(spark, sf001),
        "Logistics_Detail": jobs.logistics_district_orders(spark, sf001),
    }
    for sub, df in daily.items():
        assert got[sub] == df.agg(F.sum("total_orders_delivered")).first()[0]


def test_kept_plus_rejected_equals_input(spark, sf001):
    rejected = {r[0]: r[1] for r in jobs.rejected_lines(spark, sf001).groupBy("feed").count().collect()}
    t = jobs.Tables(spark, sf001)
    for feed, table in (("b2c", "b2c_order_lines"), ("b2b", "b2b_order_lines"), ("voucher", "voucher_order_lines")):
        kept = t.kept_feed(feed).where(F.col("seller_np").isNotNull() & ~F.col("seller_np").isin(list(t.cfg.excluded_sellers))).count()
        assert kept + rejected.get(feed, 0) == t.raw(table).count()
    assert t.logistics_facts().count() + rejected["logistics"] == t.raw("shipment_updates").count()


def test_new_providers_sum_to_distinct_providers(spark, sf001):
    t = jobs.Tables(spark, sf001)
    new = jobs.new_providers_monthly(spark, sf001).agg(F.sum("new_providers")).first()[0]
    assert new == t.b2c_facts().where(F.col("provider_key").isNotNull()).select("provider_key").distinct().count()


def test_lane_shares_add_to_about_100(spark, sf001):
    sums = jobs.lane_flow_monthly(spark, sf001).groupBy("order_year", "order_month").agg(
        F.sum("month_share").alias("s"), F.count(F.lit(1)).alias("cells")
    )
    for r in sums.collect():
        # Each cell is rounded to hundredths, so the sum may drift by half a hundredth per cell.
        assert abs(r["s"] - 100.0) <= 0.005 * r["cells"] + 1e-9
