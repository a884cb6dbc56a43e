"""Carrier responsiveness: how quickly shipments get a delivery agent.

Latency is measured from a shipment's creation to its agent assignment, over
the cleaned, de-duplicated shipments. Percentiles are Greenwald-Khanna
estimates (``percentile_approx``), merged map-side per (day, carrier), so a
carrier holding a third of all shipments never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000


def logistics_assignment_latency(timed_shipments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per order day and carrier: shipments, assigned shipments, and assignment latency in minutes.

    ``early_assignments`` counts shipments whose agent time precedes their
    creation (a clock or feed error); they are left out of the percentiles.
    """
    # Exact to the microsecond and free of time zones: both columns are zone-less timestamps.
    minutes = F.expr("timestampdiff(MICROSECOND, order_created_at, f_agent_assigned_at_date)") / F.lit(60_000_000.0)
    timed = timed_shipments.withColumn("_minutes", minutes)
    valid = F.col("_minutes") >= 0
    q = F.percentile_approx(F.when(valid, F.col("_minutes")), [0.5, 0.9], accuracy)
    agg = timed.groupBy("order_date", F.col("bpp_id").alias("carrier")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count("f_agent_assigned_at_date").alias("assigned"),
        F.count_if(F.col("_minutes") < 0).alias("early_assignments"),
        q.alias("_q"),
    )
    return agg.select(
        "order_date",
        "carrier",
        "shipments",
        "assigned",
        "early_assignments",
        F.col("_q")[0].alias("p50_minutes"),
        F.col("_q")[1].alias("p90_minutes"),
    )
