"""Approximate views stay within their promised error; the forecast beats the seasonal naive one."""

from pyspark.sql import functions as F

from ordermesh import jobs
from ordermesh.operators import forecast as FC
from ordermesh.operators import marts as M
from ordermesh.plans import activity


def test_approx_distinct_within_5_percent(spark, sf001):
    facts = jobs.Tables(spark, sf001).b2c_facts()
    exact = facts.groupBy("order_date", "delivery_state_code", "delivery_district").agg(
        F.count_distinct("network_order_id").alias("exact")
    )
    approx = jobs.approx_district_distinct_orders(spark, sf001)
    joined = approx.join(
        exact,
        [approx[c].eqNullSafe(exact[c]) for c in ("order_date", "delivery_state_code", "delivery_district")],
        "full",
    )
    rows = joined.collect()
    assert all(r["approx_orders"] is not None and r["exact"] is not None for r in rows)
    for r in rows:
        assert abs(r["approx_orders"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantiles_are_values_of_the_group_near_the_rank(spark, sf001):
    facts = jobs.Tables(spark, sf001).b2c_facts()
    q = jobs.approx_items_quantiles(spark, sf001).collect()
    grouped = (
        facts.groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m"), F.col("consolidated_categories").alias("c"))
        .agg(F.sort_array(F.collect_list("total_items")).alias("v"))
        .collect()
    )
    values = {(r["y"], r["m"], r["c"]): r["v"] for r in grouped}
    for r in q:
        v = values[(r["order_year"], r["order_month"], r["category"])]
        n = len(v)
        for p, col in ((0.5, "p50_items"), (0.9, "p90_items"), (0.99, "p99_items")):
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert ranks, col
            tol = max(1, 0.01 * n)
            assert min(abs(k - p * n) for k in ranks) <= tol + 1


def test_top_providers_close_to_exact(spark, sf001):
    facts = jobs.Tables(spark, sf001).b2c_facts().where(F.col("provider_key").isNotNull())
    exact = {
        (r[0], r[1]): r[2]
        for r in facts.groupBy(F.trunc("order_date", "month"), "provider_key").agg(F.count_distinct("network_order_id")).collect()
    }
    top = jobs.approx_top_providers(spark, sf001).collect()
    for r in top:
        e = exact[(r["month_start"], r["provider_key"])]
        assert abs(r["approx_orders"] - e) <= 0.02 * e
    assert max(r["rank"] for r in top) <= 20


def test_forecast_beats_seasonal_naive(spark, sf001):
    district = M.district_orders(jobs.Tables(spark, sf001).b2c_facts())
    naive = FC.seasonal_naive(district).toPandas()
    fc = FC.order_volume_forecast(district).toPandas()
    assert (fc["predicted_orders"] >= 0).all()
    model_error = (fc["predicted_orders"] - fc["actual_orders"]).abs().sum()
    naive_error = (naive["naive_orders"] - naive["actual_orders"]).abs().sum()
    assert model_error <= 0.9 * naive_error, (model_error, naive_error)


def test_assignment_latency_against_brute_force(spark, sf001):
    import pandas as pd

    from ordermesh.operators import facts as FX
    from ordermesh.sources.feeds import feed_order_day

    t = jobs.Tables(spark, sf001)
    rows = t.raw("shipment_updates").withColumn("order_date", feed_order_day("logistics"))
    timed = FX.distinct_timed_shipments(rows).toPandas()
    got = jobs.logistics_assignment_latency(spark, sf001).toPandas()
    timed["minutes"] = (pd.to_datetime(timed["f_agent_assigned_at_date"]) - pd.to_datetime(timed["order_created_at"])).dt.total_seconds() / 60
    assert got["shipments"].sum() == len(timed)
    assert got["assigned"].sum() == timed["f_agent_assigned_at_date"].notna().sum()
    assert got["early_assignments"].sum() == (timed["minutes"] < 0).sum()
    for _, r in got.iterrows():
        grp = timed[(timed["order_date"] == r["order_date"]) & (timed["bpp_id"] == r["carrier"])]
        v = sorted(grp.loc[grp["minutes"] >= 0, "minutes"])
        if not v:
            assert pd.isna(r["p50_minutes"])
            continue
        for p, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            ranks = [i + 1 for i, x in enumerate(v) if abs(x - r[col]) < 1e-9]
            assert ranks and min(abs(k - p * len(v)) for k in ranks) <= max(1, 0.01 * len(v)) + 1


def test_approx_concentration_within_tolerance(spark, sf001):
    exact = jobs.seller_concentration(spark, sf001).first()
    approx = activity.approx_seller_concentration(spark, sf001).first()
    assert approx["current_period"] == exact["current_period"]
    e, a = exact["percentage_of_providers_meeting_80p"], approx["percentage_of_providers_meeting_80p"]
    assert abs(a - e) <= max(0.05 * abs(e), 1.0)
