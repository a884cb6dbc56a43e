"""Counts over stored day sketches: close to exact ones, and added to day by day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermesh import jobs
from ordermesh.operators import activity as A
from ordermesh.plans import activity


def exact_counts(facts):
    """{(day, state): [providers in 7 days, in 28 days]} by going through every day's providers."""
    seen = {}
    for day, state, provider in facts.where("provider_key IS NOT NULL").select("order_date", "seller_state_code", "provider_key").distinct().collect():
        for s in (state, "ALL"):
            seen.setdefault(s, {}).setdefault(day, set()).add(provider)
    first, last = min(seen["ALL"]), max(seen["ALL"])
    out = {}
    for k in range((last - first).days + 1):
        day = first + dt.timedelta(days=k)
        for state, days in seen.items():
            counts = [len(set().union(*(days.get(day - dt.timedelta(days=j), ()) for j in range(n)))) for n in (7, 28)]
            if counts[1]:
                out[day, state] = counts
    return out


def check(rows, exact):
    got = {(r["order_date"], r["seller_state_code"]): [r["active_7d"], r["active_28d"]] for r in rows}
    assert len(got) == len(rows) and got.keys() == exact.keys()
    for key, counts in exact.items():
        for estimate, n in zip(got[key], counts):
            assert abs(estimate - n) <= max(1, 0.05 * n) * (n > 0), (key, estimate, n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_active_providers_are_close_to_exact(spark, data_root, folder):
    root = str(data_root / folder)
    check(activity.rolling_active_providers(spark, root).collect(), exact_counts(jobs.Tables(spark, root).b2c_facts()))


def test_new_days_are_added_and_only_revised_ones_replaced(spark, sf0001, tmp_path):
    path, early = str(tmp_path / "sketches"), str(tmp_path / "early")
    full = jobs.Tables(spark, sf0001)
    revised = dt.date(2024, 3, 5)
    lines = full.raw("b2c_order_lines").where((F.col("created_at") < "2024-05-01") & ~F.col("created_at").startswith(str(revised)))
    lines.write.parquet(early + "/b2c_order_lines.parquet")
    before = activity.bring_up_to_date(jobs.Tables(spark, sf0001, roots={"b2c_order_lines": early}), path, A.daily_provider_sketches)
    files = set(before.inputFiles())
    after = activity.bring_up_to_date(full, path, A.daily_provider_sketches, revised=[revised])
    assert files < set(after.inputFiles())
    check(activity.rolling_active_providers(spark, sf0001, path).collect(), exact_counts(full.b2c_facts()))


def test_no_lines_give_no_rows(spark, sf0001, tmp_path):
    full = jobs.Tables(spark, sf0001)
    for name in ("b2c_order_lines", "pincode_areas"):
        full.raw(name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert activity.rolling_active_providers(spark, str(tmp_path)).count() == 0
    assert activity.approx_seller_concentration(spark, str(tmp_path)).count() == 0
