"""Writers: published tables, day-partitioned facts, JSON records, CSV copies, JDBC.

Published tables are replaced whole (``mode("overwrite")``); day-partitioned
tables replace only the days a write carries (dynamic partition overwrite),
which Spark commits per partition at the end of the job, so a failed or lost
job leaves the earlier version of every day in place.

Before a day-partitioned write the rows are rebalanced on the day (see
:func:`day_layout`): each day folder gets a few files instead of one per task,
and a busy day is still split over several tasks.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, which a cluster has to set. When a local
    run configures no folder, a fresh temporary folder is created and registered as the session's
    checkpoint folder, so every later call agrees on it.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if configured:
        if context.getCheckpointDir() is None:
            # Named in the session after the context started: register it so checkpoints work.
            context.setCheckpointDir(configured)
        return configured
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="ordermesh-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under :func:`work_root`; never reused, never removed."""
    return os.path.join(work_root(spark), "ordermesh", job, uuid.uuid4().hex)


def day_layout(df: DataFrame, day: str = "order_date", *cluster: Column | str) -> DataFrame:
    """Rebalance on the day, then sort each task's rows by day and ``cluster``, NULLs last.

    The ``REBALANCE`` hint lets adaptive execution even out the write: a busy
    day is split over several tasks and small days share one, without the
    sampling pass (and the second computation of the input) that range
    partitioning needs. Sorting within each task keeps every file's values of
    the cluster columns in narrow ranges for Parquet statistics to skip on.
    """
    keys = [F.col(day).asc_nulls_last()] + [
        (F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in cluster
    ]
    return df.hint("rebalance", day).sortWithinPartitions(*keys)


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the table at ``path`` with ``df`` (all of it)."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str = "order_date") -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .format("parquet")
        .save(path)
    )


def _files(spark: SparkSession, path: str) -> set[str]:
    try:
        return set(spark.read.parquet(path).inputFiles())
    except AnalysisException:
        return set()


def days_held(spark: SparkSession, path: str, partition_by: str = "order_date") -> set[dt.date]:
    """Days that a day-partitioned table has files for."""
    return {dt.date.fromisoformat(m[1]) for f in _files(spark, path) if (m := re.search(rf"/{partition_by}=(\d{{4}}-\d\d-\d\d)/", f))}


def replace_days(df: DataFrame, path: str, days: Iterable[dt.date], partition_by: str = "order_date") -> None:
    """Write ``df``, which holds rows of ``days`` only, so that each of these days has exactly its rows, or none."""
    spark = df.sparkSession
    before = _files(spark, path)
    replace_partitions(df, path, partition_by)
    kept = {f.rsplit("/", 2)[-2] for f in before & _files(spark, path)} if before else set()
    clear_partitions(spark, path, [d for d in days if f"{partition_by}={d}" in kept], partition_by)


def clear_partitions(spark: SparkSession, path: str, days: list, partition_by: str = "order_date") -> None:
    """Leave the given day partitions of a table without rows.

    A partition overwrite touches only partitions it has rows for, so a day that
    lost its last row is overwritten with an empty file of its own.
    """
    if days:
        schema = spark.read.parquet(path).drop(partition_by).schema
        for day in days:
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(os.path.join(path, f"{partition_by}={day}"))


def read_table(spark: SparkSession, path: str, like: DataFrame | None = None, ignore_corrupt: bool = False) -> DataFrame:
    """Read a written table, with the columns (order and types) of ``like`` when given."""
    reader = spark.read
    if ignore_corrupt:
        reader = reader.option("ignoreCorruptFiles", "true")
    if like is not None:
        return reader.schema(like.schema).parquet(path).select(*like.columns)
    return reader.parquet(path)


def write_json_records(records: DataFrame, column: str, path: str) -> None:
    """Write one JSON text per line from ``column`` (already serialised), replacing the folder."""
    records.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV copy with a header row; NULLs stay unquoted empty fields, empty strings are quoted."""
    df.write.mode("overwrite").option("header", "true").option("emptyValue", '""').csv(path)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    columns: list[str],
    mode: str = "append",
    batch_size: int = 10_000,
    partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Insert ``df`` into a database table, binding columns by name.

    ``columns`` is the target table's column list; the frame is projected to
    it by name before the insert, so column order in ``df`` never matters.
    Each task writes its rows in one transaction.
    """
    out = df.select(*columns)
    if partitions:
        out = out.repartition(partitions)
    writer = out.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
