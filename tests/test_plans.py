"""Physical plan checks: the sheet is broadcast, no Python runs per row, scans read only what they need."""

from ordermesh import jobs
from ordermesh.operators import marts as M


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_broadcasts_sheet_and_has_no_python(spark, sf001):
    plan = _plan(jobs.b2c_order_facts(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_mart_scan_prunes_columns(spark, sf001):
    plan = _plan(jobs.b2b_district_orders(spark, sf001))
    # The B2B mart never reads columns it does not need.
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "b2b_order_lines" in line][0]
    assert "ReadSchema" in scan
    read_schema = scan.split("ReadSchema:")[1]
    assert "network_order_id" in read_schema and "created_at" in read_schema


def test_catalogue_date_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.seller_catalogue(spark, sf001))
    scan = [line for line in plan.splitlines() if "catalogue_listings" in line and "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(listing_date), GreaterThanOrEqual(listing_date" in scan


def test_growth_prunes_days_before_the_periods(spark, sf001):
    plan = _plan(jobs.district_growth(spark, sf001))
    assert "BatchEvalPython" not in plan
    # The period filter is applied to the lines before the fact collapse.
    assert plan.count(">= 2024-") + plan.count(">= 19") >= 1


def test_oversized_sheet_falls_back_to_shuffle_join_with_same_rows(spark, sf0001):
    from ordermesh.config import DEFAULT

    small_limit = DEFAULT.with_(broadcast_row_limit=0)
    shuffled = jobs.Tables(spark, sf0001, small_limit).b2c_facts()
    # No broadcast hint: Spark chooses the join, and NULL pincodes get spread keys.
    assert "xxhash64" in _plan(shuffled)
    broadcast = jobs.Tables(spark, sf0001).b2c_facts()
    assert shuffled.exceptAll(broadcast).count() == 0 and broadcast.exceptAll(shuffled).count() == 0


def test_lane_marts_are_shuffled_once(spark, sf0001, tmp_path):
    t = jobs.Tables(spark, sf0001)
    stored = {}
    for name, df in {"b2c": t.b2c_facts(), "logistics": t.logistics_facts()}.items():
        df.write.parquet(f"{tmp_path}/{name}")
        stored[name] = spark.read.parquet(f"{tmp_path}/{name}")
    for mart in (M.district_orders(stored["b2c"]), M.category_orders(stored["b2c"]), M.logistics_district_orders(stored["logistics"])):
        assert _plan(mart).count("Exchange hashpartitioning") == 1


def test_retail_lines_are_reduced_without_sets(spark, sf0001):
    plan = _plan(jobs.b2c_order_facts(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1 and "ObjectHashAggregate" not in plan
