"""Hand-built rows with known answers for the rules that are easy to get wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermesh import schemas
from ordermesh.functions import clean as C
from ordermesh.operators import facts as FX
from ordermesh.operators import insights as I
from ordermesh.operators import marts as M
from ordermesh.operators.geo import PincodeLookup
from ordermesh.operators.rows import repeat_rows
from ordermesh.sources.feeds import feed_order_day
from rows import SHEET, b2c_frame, b2c_line, sheet_frame


def _facts(spark, *lines):
    raw = b2c_frame(spark, *lines).withColumn("order_date", feed_order_day("b2c"))
    raw = raw.where(F.col("order_date") >= F.lit(dt.date(2023, 11, 1)))
    return FX.b2c_order_facts(raw, PincodeLookup.build(sheet_frame(spark, SHEET)))


def test_quantity_rounds_half_away_and_ignores_junk(spark):
    rows = _facts(
        spark,
        b2c_line(qty="2.5"),
        b2c_line(qty="-2.5", sub_category="Dal"),
        b2c_line(qty=" 2\t", sub_category="Oil"),
        b2c_line(qty="1 kg", sub_category="Oil"),
        b2c_line(qty="1,000", sub_category="Salt"),
        b2c_line(qty=None, sub_category="Salt"),
    ).collect()
    items = {r["sub_category"]: r["total_items"] for r in rows}
    assert items == {"Rice": 3.0, "Dal": -3.0, "Oil": 2.0, "Salt": 0.0}


def test_category_label_and_flag(spark):
    rows = _facts(
        spark,
        b2c_line(network_order_id="a", category="Grocery"),
        b2c_line(network_order_id="a", category="Food"),
        b2c_line(network_order_id="b", category="Grocery"),
        b2c_line(network_order_id="b", category=None),
        b2c_line(network_order_id="c", category=None),
        b2c_line(network_order_id=None, category="Grocery"),
        b2c_line(network_order_id="d", sub_category=None, category="Grocery"),
    ).collect()
    got = {(r["network_order_id"], r["sub_category"]): (r["consolidated_categories"], r["multi_category_flag"]) for r in rows}
    assert got[("a", "Rice")] == ("Multi Category", 1)
    assert got[("b", "Rice")] == ("Grocery,Missing", 0)
    assert got[("c", "Rice")] == ("Missing", 0)
    assert got[(None, "Rice")] == ("Missing", 0)
    assert got[("d", None)] == ("Missing", 0)


def test_pincodes_masked_stripped_and_resolved(spark):
    rows = _facts(
        spark,
        b2c_line(network_order_id="a", delivery_pincode="\t110001 "),
        b2c_line(network_order_id="b", delivery_pincode="110XXX"),
        b2c_line(network_order_id="c", delivery_pincode="******"),
        b2c_line(network_order_id="d", delivery_pincode="400001"),
        b2c_line(network_order_id="e", delivery_pincode="600001"),
        b2c_line(network_order_id="f", seller_pincode="560001"),
    ).collect()
    got = {r["network_order_id"]: r for r in rows}
    assert got["a"]["delivery_pincode"] == "110001" and got["a"]["delivery_state"] == "Delhi"
    assert got["b"]["delivery_pincode"] is None and got["b"]["delivery_state"] is None
    assert got["c"]["delivery_pincode"] is None
    # Listed under two districts: ambiguous, so no geography.
    assert got["d"]["delivery_district"] is None and got["d"]["delivery_state"] is None
    # A unique row with a NULL district still resolves its state.
    assert got["e"]["delivery_district"] is None and got["e"]["delivery_state"] == "Tamil Nadu"
    # A verbatim repeat collapses.
    assert got["f"]["seller_state_code"] == "KA"


def test_order_day_parsing(spark):
    rows = _facts(
        spark,
        b2c_line(network_order_id="a", created_at="2024-03-05T23:59:59.123Z"),
        b2c_line(network_order_id="b", created_at="2024-03-05T10:00:00+05:30"),
        b2c_line(network_order_id="c", created_at="2024-03-05 10:00:00"),
        b2c_line(network_order_id="d", created_at="bad"),
        b2c_line(network_order_id="e", created_at="2023-10-31T23:00:00"),
        b2c_line(network_order_id="f", created_at="2024-02-30T10:00:00"),
    ).collect()
    assert {r["network_order_id"]: r["order_date"] for r in rows} == {"a": dt.date(2024, 3, 5), "b": dt.date(2024, 3, 5)}


def test_excluded_and_missing_seller_apps_dropped(spark):
    rows = _facts(
        spark,
        b2c_line(network_order_id="a", seller_np="gw-staging.sellerhub.example/api/np"),
        b2c_line(network_order_id="b", seller_np=None),
        b2c_line(network_order_id="c", seller_np="GW-STAGING.SELLERHUB.EXAMPLE/API/NP"),
    ).collect()
    assert [r["network_order_id"] for r in rows] == ["c"]


def test_status_domain_and_provider_key(spark):
    rows = _facts(
        spark,
        b2c_line(network_order_id="a", order_status="  ", domain=" nic2004:52110 ", seller_np="Seller.A ", provider_id=" P1"),
        b2c_line(network_order_id="b", order_status=None, domain="nic2004:52120", provider_id=None),
    ).collect()
    got = {r["network_order_id"]: r for r in rows}
    assert got["a"]["order_status"] == "In-progress" and got["a"]["domain"] == "Retail"
    assert got["a"]["provider_key"] == "seller.a-p1"
    assert got["b"]["domain"] == "Others" and got["b"]["provider_key"] is None


@pytest.mark.parametrize(
    "num,den,share",
    [(23, 160, 14.38), (1, 8, 12.5), (201, 20000, 1.01), (-1, 8, -12.5), (0, 5, 0.0), (2, 3, 66.67), (1, 0, None)],
)
def test_hundredths_share(spark, num, den, share):
    got = spark.range(1).select(C.hundredths_share(F.lit(num), F.lit(den))).first()[0]
    assert got == share


def test_whole_percent_rounds_twice(spark):
    got = spark.range(1).select(C.whole_percent(F.lit(1), F.lit(8)), C.whole_percent(F.lit(-1), F.lit(8))).first()
    assert tuple(got) == (13, -13)


def test_period_bounds_unclamped(spark):
    days = spark.createDataFrame([(dt.date(2024, 3, 31),), (dt.date(2024, 3, 1),)], "order_date date")
    b = I.Periods.of(days)
    assert b.current_mtd == (dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    assert b.prev_mtd == (dt.date(2024, 2, 1), dt.date(2024, 3, 2))
    assert b.current_wtd == (dt.date(2024, 3, 25), dt.date(2024, 3, 31))
    assert b.prev_wtd == (dt.date(2024, 3, 18), dt.date(2024, 3, 24))


def test_seller_concentration_example(spark):
    # Providers with 50, 20, 20 and 10 distinct orders in the latest month: only the first passes.
    rows = []
    n = 0
    for provider, orders in (("p1", 50), ("p2", 20), ("p3", 20), ("p4", 10)):
        for _ in range(orders):
            n += 1
            rows.append((dt.date(2024, 7, 1 + n % 28), f"o{n}", provider))
    facts = spark.createDataFrame(rows, "order_date date, network_order_id string, provider_key string")
    anchor = max(r[0] for r in rows)
    out = I.seller_concentration(facts, anchor).first()
    assert out["percentage_of_providers_meeting_80p"] == 25.0
    assert out["current_period"] == "Jul 01, 2024 - Jul 28, 2024"


def test_growth_row_shape(spark):
    # Made-up mart rows: one district present only in the previous MTD, one with a NULL district name in both.
    rows = [
        (dt.date(2024, 3, 5), "Delhi", "New Delhi", 4, 1, 1),
        (dt.date(2024, 2, 3), "Delhi", "New Delhi", 2, 1, 1),
        (dt.date(2024, 2, 3), "Goa", "North Goa", 3, 0, 0),
        (dt.date(2024, 3, 5), "Goa", None, 5, 0, 0),
        (dt.date(2024, 2, 4), "Goa", None, 1, 0, 0),
    ]
    district = spark.createDataFrame(
        rows,
        "order_date date, delivery_state string, delivery_district string, total_orders_delivered long, intrastate_orders long, intradistrict_orders long",
    )
    periods = I.Periods.of(district)
    got = I.district_growth(district, periods).collect()
    keyed = sorted((r["delivery_state"], r["delivery_district"] or "", r["current_mtd_demand"], r["prev_mtd_demand"]) for r in got)
    assert ("Delhi", "New Delhi", 4, 2) in keyed
    assert ("Goa", "North Goa", 0, 3) in keyed
    # The NULL-district key splits into one row per period it appears in.
    assert ("Goa", "", 5, 0) in keyed and ("Goa", "", 0, 1) in keyed
    north_goa = [r for r in got if r["delivery_district"] == "North Goa"][0]
    assert north_goa["total_gain"] == -3 and north_goa["total_gain_percent"] == -100.0
    merged = I.district_growth_merged(district, periods).collect()
    assert len(merged) == 3


def test_shipment_cleaning(spark):
    # Shipment rows made up for the test.
    base = dict(
        order_id="s1", transaction_id="t1", bap_id="buyer.a.example", bpp_id="lsp.a.example", provider_id="pr",
        item_id="i1", fulfillment_status="x", domain="nic2004:60232", f_agent_assigned_at_date=None,
        latest_order_status="CANCELLED", network_retail_order_id="o1", shipment_type="P2P",
        pick_up_pincode=" 560001", delivery_pincode="000123", network_retail_order_category="",
        on_confirm_sync_response=None, on_confirm_error_code=None, on_confirm_error_message=None,
        order_created_at=dt.datetime(2024, 6, 1, 10, 0),
    )
    names = [f.name for f in schemas.SHIPMENT_UPDATES.fields]

    def row(**kw):
        d = dict(base, **kw)
        return tuple(d[n] for n in names)

    raw = spark.createDataFrame(
        [
            row(order_id="drop_p2p"),
            row(order_id="keep_null_type", shipment_type=None),
            row(order_id="keep_before_cutoff", order_created_at=dt.datetime(2024, 4, 30, 9, 0)),
            row(order_id="forced_p2p", shipment_type="P2H2P", bpp_id="lsp.fleetcab.example"),
            row(order_id="test", bpp_id="lsp-test.sandbox.example"),
            row(order_id="nack", on_confirm_sync_response="NACK", shipment_type="P2H2P"),
            row(order_id="repeat", latest_order_status="COMPLETED"),
            row(order_id="repeat", latest_order_status="COMPLETED"),
        ],
        schemas.SHIPMENT_UPDATES,
    ).withColumn("order_date", feed_order_day("logistics"))
    out = FX.logistics_facts(raw, PincodeLookup.build(sheet_frame(spark, SHEET))).collect()
    ids = sorted(r["order_id"] for r in out)
    assert ids == ["keep_before_cutoff", "keep_null_type", "repeat"]
    r = [x for x in out if x["order_id"] == "repeat"][0]
    assert r["latest_order_status"] == "Delivered"
    assert r["pick_up_pincode"] == "-1" and r["delivery_pincode"] == "123"
    assert r["network_retail_order_category"] == "Undefined"


def test_repeat_rows_chunks(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", 25)], "k string, n long")
    got = repeat_rows(df, "n", chunk=4).groupBy("k").count().collect()
    assert {r["k"]: r["count"] for r in got} == {"b": 1, "c": 7, "d": 25}


def test_district_counts_null_names_in_neither(spark):
    # Fact rows made up for the test.
    facts = spark.createDataFrame(
        [
            (dt.date(2024, 3, 5), "o1", "A", "S1", "c1", "A", "S1", "c1", "p1", 1.0),
            (dt.date(2024, 3, 5), "o2", "A", "S1", "c1", None, None, None, "p2", 2.0),
            (dt.date(2024, 3, 5), None, "A", "S1", "c1", "A", "S1", "c1", "p3", 4.0),
        ],
        "order_date date, network_order_id string, delivery_district string, delivery_state string, "
        "delivery_state_code string, seller_district string, seller_state string, seller_state_code string, "
        "delivery_pincode string, total_items double",
    )
    rows = {r["seller_district"]: r for r in M.district_orders(facts).collect()}
    same = rows["A"]
    # The NULL order id counts toward locality but not orders: the share exceeds 100.
    assert same["total_orders_delivered"] == 1 and same["intrastate_orders"] == 2
    assert same["intrastate_orders_percentage"] == 200.0 and same["total_items"] == 5.0
    missing = rows[None]
    assert missing["intrastate_orders"] == 0 and missing["interstate_orders"] == 0
