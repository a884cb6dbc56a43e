"""Load the fact tables into serving tables, one day partition at a time, binding columns by name.

Serving tables are Spark SQL tables in a ``serving`` database of the session
catalog, stored as day-partitioned Parquet; a dashboard reads them through
Spark SQL. Each table is loaded by one job that replaces exactly the days it
carries: a day becomes visible only when the job commits, and a failed job
leaves every day as it was. Rows are projected onto the serving table's own
column list by name before the insert, so the frame's column order never
matters. For a relational serving database, :func:`ordermesh.sources.sinks.write_jdbc`
does the same binding over JDBC.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh import jobs
from ordermesh.config import FACT_TABLES
from ordermesh.plans.refresh import build_fact, publish_facts, write_fact
from ordermesh.sources import sinks


def _create_table(spark: SparkSession, name: str, like: DataFrame, location: str) -> None:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet PARTITIONED BY (order_date) LOCATION '{location}'"
    )


def _table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def load_serving_table(spark: SparkSession, database: str, table: str, facts: DataFrame, location: str) -> DataFrame:
    """Replace the days of ``facts`` in ``database.table``; return (table_name, order_date, rows) loaded.

    ``location`` is used when the table is created; an existing table keeps its own.
    """
    name = f"{database}.{table}"
    _create_table(spark, name, facts, location)
    location = _table_location(spark, name)
    target_columns = [c for c in spark.table(name).columns]
    write_fact(facts.select(*target_columns), location, table, whole=False)
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    days = facts.select("order_date").distinct()
    loaded = spark.table(name).join(days, "order_date", "left_semi")
    return loaded.groupBy("order_date").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), "order_date", "rows"
    )


def serving_load(spark: SparkSession, root: str, database: str = "serving") -> DataFrame:
    """Write the four facts, then load them from storage into ``database`` (created under the run folder if absent)."""
    t = jobs.Tables(spark, root)
    folder = sinks.run_folder(spark, "serving_load")
    paths = publish_facts(t, os.path.join(folder, "facts"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{os.path.join(folder, database)}'")
    out = None
    for table in FACT_TABLES:
        written = sinks.read_table(spark, paths[table], like=build_fact(t, table))
        location = os.path.join(folder, database, table)
        part = load_serving_table(spark, database, table, written, location)
        out = part if out is None else out.unionByName(part)
    return out
