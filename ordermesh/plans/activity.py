"""Stored sketches of each retail order day, and the counts that are read off them."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh import jobs
from ordermesh.operators import activity as A
from ordermesh.operators import insights as I
from ordermesh.sources import sinks


def bring_up_to_date(
    t: jobs.Tables, path: str, sketch: Callable[[DataFrame], DataFrame], since: dt.date | None = None, revised: Iterable[dt.date] = ()
) -> DataFrame:
    """The sketches stored at ``path`` after adding the order days that follow the last one there.

    Only facts of new days, ``since`` a given day if there is one, and of
    ``revised`` days are built; the sketches of a revised day are replaced.
    """
    revised = sorted(revised)
    held = sinks.days_held(t.spark, path)
    start = max([d for d in (since, max(held) + dt.timedelta(days=1) if held else None) if d], default=None)
    facts = t.b2c_facts(min([start, *revised]) if start else None)
    if start:
        facts = facts.where((F.col("order_date") >= F.lit(start)) | F.col("order_date").isin(revised))
    new = sketch(facts)
    sinks.replace_days(new.hint("rebalance", "order_date"), path, revised)
    return sinks.read_table(t.spark, path, like=new)


def rolling_active_providers(spark: SparkSession, root: str, history: str | None = None, revised: Iterable[dt.date] = ()) -> DataFrame:
    """Sellers active in the last 7 and 28 days, for every day and seller state.

    ``history`` is the folder of daily sketches, by default a new one. Days that
    it holds are not read again, unless they are named as ``revised``.
    """
    path = history or os.path.join(sinks.run_folder(spark, "rolling_active_providers"), "sketches")
    return A.rolling_active_providers(bring_up_to_date(jobs.Tables(spark, root), path, A.daily_provider_sketches, revised=revised))


def approx_seller_concentration(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Seller concentration of the latest month, from each provider's daily order sketches.

    ``history`` is the folder of these sketches, by default a new one; days of
    the month that it holds are not read again.
    """
    t = jobs.Tables(spark, root)
    latest = jobs.latest_b2c_day(t)
    path = history or os.path.join(sinks.run_folder(spark, "approx_seller_concentration"), "sketches")
    since = latest.replace(day=1) if latest else None
    return I.sketched_seller_concentration(bring_up_to_date(t, path, A.daily_order_sketches, since), latest, t.cfg)
