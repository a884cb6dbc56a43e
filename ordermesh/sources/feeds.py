"""Readers of the raw feeds, the catalogue and the pincode sheet.

Every reader applies the table's explicit schema. The order-day filters that
start the history are applied right after the scan; they sit on parsed
columns, so Parquet cannot skip on them, but column pruning still reaches the
scan because every reader is lazy and callers project what they use.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermesh import schemas
from ordermesh.config import DEFAULT, EtlConfig
from ordermesh.functions.clean import order_day_from_text


def table_path(root: str, name: str) -> str:
    """Location of a table under ``root``: ``name.parquet`` if present, else the folder ``name``."""
    single = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(single):
        return single
    return os.path.join(root, name)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its explicit schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(root, name))


def feed_order_day(feed: str) -> Column:
    """Order day of a raw row of ``feed`` ('b2c', 'b2b', 'voucher', 'logistics' or 'catalogue')."""
    if feed in ("b2c", "b2b"):
        return order_day_from_text("created_at")
    if feed == "voucher":
        return F.col("created_date")
    if feed == "logistics":
        return F.to_date(F.col("order_created_at"))
    if feed == "catalogue":
        return F.col("listing_date")
    raise ValueError(f"unknown feed {feed!r}")


def read_feed(
    spark: SparkSession,
    root: str,
    feed: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Raw rows of one order feed with an ``order_date`` column, limited to ``[start, end]``.

    Rows without an order day are dropped. Bounds are inclusive; ``None`` leaves
    that side open.
    """
    df = read_raw(spark, root, schemas.FEED_TABLES[feed]).withColumn("order_date", feed_order_day(feed))
    # A bound already rejects a NULL day; testing it separately would parse every line twice.
    if start is not None:
        df = df.where(F.col("order_date") >= F.lit(start))
    else:
        df = df.where(F.col("order_date").isNotNull())
    if end is not None:
        df = df.where(F.col("order_date") <= F.lit(end))
    return df


def read_staged_feed(
    spark: SparkSession, path: str | tuple[str, ...], feed: str, start: dt.date | None = None, end: dt.date | None = None, ignore_corrupt: bool = False
) -> DataFrame:
    """A feed's staged copy (raw rows in ``order_date=`` folders), limited to ``[start, end]``.

    ``path`` is its folder, or several batch folders side by side.

    The bounds are partition filters: folders outside them are never opened.
    An unreadable file fails the read unless ``ignore_corrupt`` asks to skip it.
    """
    schema = T.StructType(schemas.RAW_TABLES[schemas.FEED_TABLES[feed]].fields + [T.StructField("order_date", T.DateType())])
    if not path:
        return spark.createDataFrame([], schema)
    reader = spark.read.option("ignoreCorruptFiles", str(ignore_corrupt).lower()).schema(schema)
    df = reader.parquet(path) if isinstance(path, str) else reader.option("basePath", os.path.dirname(path[0])).parquet(*path).select(*schema.names)
    if start is not None:
        df = df.where(F.col("order_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("order_date") <= F.lit(end))
    return df


def read_pincode_sheet(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "pincode_areas")


def read_pincode_csv(spark: SparkSession, path: str) -> DataFrame:
    """The pincode sheet exported as CSV with a header row, every value kept as text.

    Header names are matched by name, ignoring case, spaces and underscores
    (``Pincode``, ``Districtname``, ``Statename``, ``Statecode``), so column
    order in the export does not matter.
    """
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    wanted = {"pincode": "pincode", "districtname": "district_name", "statename": "state_name", "statecode": "state_code"}
    by_key = {c.lower().replace(" ", "").replace("_", ""): c for c in raw.columns}
    missing = [k for k in wanted if k not in by_key]
    if missing:
        raise ValueError(f"pincode sheet lacks columns: {', '.join(missing)}")
    return raw.select(*[F.col(f"`{by_key[k]}`").cast("string").alias(v) for k, v in wanted.items()])


def read_catalogue(spark: SparkSession, root: str, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Catalogue listings dated on or after the start date (NULL dates dropped).

    The date filter is on a stored column, so it reaches the Parquet scan.
    """
    return read_raw(spark, root, "catalogue_listings").where(F.col("listing_date") >= F.lit(cfg.start_date))


def read_catalogue_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    lower: dt.date,
    upper: dt.date,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Catalogue listings from a database table, read in parallel on the listing date.

    ``listing_date`` splits the read into ``partitions`` ranges between
    ``lower`` and ``upper``; rows outside the range still land in the end
    partitions. Column names must match :data:`ordermesh.schemas.CATALOGUE_LISTINGS`.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "listing_date")
        .option("lowerBound", lower.isoformat())
        .option("upperBound", upper.isoformat())
        .option("numPartitions", str(partitions))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.CATALOGUE_LISTINGS.fields]
    return reader.load().select(*cols)
