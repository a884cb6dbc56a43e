"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.sources import sinks


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: (id, component).

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    self-links do not matter, rows with a NULL are ignored. Every round takes
    the smallest label among an id's neighbours and then the label of that
    label, which doubles the distance covered, until nothing changes. Labels
    are checkpointed each round, so a lost executor costs one round at most,
    and only the number of changed labels reaches the driver.
    """
    sinks.work_root(links.sparkSession)
    ends = links.where("a <> b").select("a", "b")
    ends = ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = ends.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
    labels = labels.select("id", F.least("id", "b").alias("component")).checkpoint()
    while True:
        near = ends.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        own = labels.join(near, "id").select("id", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        root = labels.select(F.col("id").alias("label"), F.col("component").alias("root"))
        step = own.join(root, "label").select("id", F.least("label", "root").alias("component"), "before").checkpoint()
        labels = step.select("id", "component")
        if step.where("component <> before").isEmpty():
            return labels
