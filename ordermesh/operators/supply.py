"""Views for those who advise sellers and plan the nightly run: what is listed, sold and bought together, and what lands late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.config import DEFAULT, EtlConfig
from ordermesh.functions import clean as C
from ordermesh.operators.quality import QUALITY_COUNTER_NAMES

#: Areas with fewer active sellers do not show their number in public.
LEAST_SHOWN = 3
#: Days before a report whose shares it is compared with.
PRIOR_DAYS = 28


def late_line_arrival_profile(arrivals: DataFrame) -> DataFrame:
    """Lines per feed, arrival day and number of days since their order day (NULL without a readable order time)."""
    day = F.to_date("landed_at")
    late = F.date_diff(day, C.order_day_from_text("order_time"))
    return arrivals.groupBy("feed", day.alias("arrival_day"), late.alias("days_late")).agg(F.count(F.lit(1)).alias("lines"))


def public_active_sellers(retail: DataFrame, logistics: DataFrame, least: int = LEAST_SHOWN) -> DataFrame:
    """Distinct sellers of the monthly rosters per country, state and district; numbers below ``least`` are withheld.

    Each roster row counts at three levels. Sellers are made distinct by area
    before they are counted, so a large state is never gathered in one task.
    """
    rosters = retail.select(F.lit("Retail").alias("domain_name"), "*").unionByName(logistics.select(F.lit("Logistics").alias("domain_name"), "*"))
    state, district, none = F.col("seller_state_code"), F.col("seller_district"), F.lit(None).cast("string")
    area = lambda level, code, name: F.struct(F.lit(level).alias("level"), code.alias("seller_state_code"), name.alias("seller_district"))
    areas = F.explode(F.array(area("country", none, none), area("state", state, none), area("district", state, district)))
    keys = ("domain_name", "month_start", "level", "seller_state_code", "seller_district")
    sellers = rosters.select("domain_name", F.make_date("order_year", "order_month", F.lit(1)).alias("month_start"), "provider_key", areas.alias("area"))
    counts = sellers.select("domain_name", "month_start", "area.*", "provider_key").distinct().groupBy(*keys).agg(F.count("provider_key").alias("n"))
    return counts.select(*keys, F.when(F.col("n") >= least, F.col("n")).alias("active_sellers"), (F.col("n") < least).alias("withheld"))


def subcategory_affinity(b2c_facts: DataFrame) -> DataFrame:
    """Pairs of sub-categories that orders hold together, with their lift over chance.

    Orders with the same sub-categories are counted first, so pairs are formed
    once per distinct basket. A NULL next to a basket's entries stands for the
    basket itself: its pairs carry the single counts and the number of orders.
    """
    sub = F.col("sub_category")
    named = b2c_facts.where("network_order_id IS NOT NULL").where(sub.isNotNull() & (sub != "") & (F.upper(sub) != "UNDEFINED"))
    baskets = named.groupBy("network_order_id").agg(F.sort_array(F.collect_set("sub_category")).alias("basket"))
    baskets = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("orders"))
    entries = F.concat(F.array(F.lit(None).cast("string")), "basket")
    left = baskets.select("orders", F.posexplode(entries).alias("at", "a"), entries.alias("entries"))
    cells = left.select("orders", "a", F.explode(F.expr("slice(entries, at + 1, size(entries))")).alias("b")).groupBy("a", "b").agg(F.sum("orders").alias("orders"))
    total = cells.where("a IS NULL AND b IS NULL").select(F.lit(1).alias("one"), F.col("orders").alias("n"))
    single = cells.where("a IS NULL AND b IS NOT NULL").select("b", "orders")
    pairs = cells.where("a IS NOT NULL AND a <> b").withColumn("one", F.lit(1)).join(total, "one")
    pairs = pairs.join(single.toDF("a", "orders_a"), "a").join(single.toDF("b", "orders_b"), "b")
    lift = F.col("orders").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select(F.col("a").alias("sub_category_a"), F.col("b").alias("sub_category_b"), F.col("orders").alias("orders_together"), "orders_a", "orders_b", lift.alias("lift"))


def catalogue_activation(listings: DataFrame, b2c_facts: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Sellers that list a sub-category, that sell it, and that do both, per month."""
    listed = listings.where(C.not_excluded_seller("seller_app", cfg.excluded_sellers)).select(
        F.trunc("listing_date", "month").alias("month_start"), "sub_category", C.order_provider_key("seller_app", "provider_id").alias("provider_key"), F.lit(True).alias("lists"), F.lit(False).alias("sells")
    )
    sold = b2c_facts.select(F.trunc("order_date", "month").alias("month_start"), "sub_category", "provider_key", F.lit(False).alias("lists"), F.lit(True).alias("sells"))
    sellers = listed.unionByName(sold).where("provider_key IS NOT NULL").groupBy("month_start", "sub_category", "provider_key").agg(F.max("lists").alias("lists"), F.max("sells").alias("sells"))
    return sellers.groupBy("month_start", "sub_category").agg(
        F.count_if("lists").alias("listing_sellers"), F.count_if("sells").alias("selling_sellers"), F.count_if(F.col("lists") & F.col("sells")).alias("active_listing_sellers")
    )


def data_quality_trend(history: DataFrame, days: int = PRIOR_DAYS) -> DataFrame:
    """Each counter's share of the checked lines per day and seller app, next to its share over the ``days`` before."""
    of_cancelled = ("null_cans_code", "null_cans_dt_time")
    counters = F.array(*(F.struct(F.lit(c).alias("counter"), F.col(c).alias("missing"), F.col("total_canceled_orders" if c in of_cancelled else "total_orders").alias("checked")) for c in QUALITY_COUNTER_NAMES))
    rows = history.select("ord_date", "seller_np", F.inline(counters))
    before = Window.partitionBy("seller_np", "counter").orderBy(F.unix_date("ord_date")).rangeBetween(-days, -1)
    share = lambda missing, checked: F.when(checked > 0, 100.0 * missing / checked)
    return rows.select("*", share(F.col("missing"), F.col("checked")).alias("share"), share(F.sum("missing").over(before), F.sum("checked").over(before)).alias("prior_share"))
