"""Taking in delivered feed files, each of them once.

Feeds arrive as files that are never changed. A log names every file taken in.
Each intake reads only files that the log lacks, lands their rows by order day
in a new batch folder, and then logs the files in a single step. A batch that no
log entry names does not exist for readers, so an intake that stops midway takes
nothing in, and the next one reads its files again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh import schemas
from ordermesh.config import DEFAULT, EtlConfig
from ordermesh.sources import feeds, sinks

LOG = "intake_run int, feed string, file string, batch string, rows_read bigint, rows_staged bigint"


class Intake:
    """The files and staged rows of one location."""

    def __init__(self, spark: SparkSession, location: str, cfg: EtlConfig = DEFAULT):
        self.spark = spark
        self.location = location
        self.cfg = cfg
        self.log = os.path.join(location, "_files")

    def files(self) -> DataFrame:
        """One row per file taken in, with the run that did and the rows it read and staged."""
        try:
            return self.spark.read.schema(LOG).parquet(self.log)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG)

    def staged(self) -> dict[str, tuple[str, ...]]:
        """The batch folders of every feed, for :class:`ordermesh.jobs.Tables`."""
        batches: dict[str, tuple[str, ...]] = dict.fromkeys(schemas.FEED_TABLES, ())
        for r in self.files().select("feed", "batch").distinct().orderBy("batch").collect():  # one row per night and feed
            batches[r["feed"]] += (r["batch"],)
        return batches

    def take_in(self, landing: dict[str, str]) -> int:
        """Stage the rows of all new files in the folders that ``landing`` names by feed; return how many files there were."""
        known = {(r["feed"], r["file"]) for r in self.files().select("feed", "file").collect()}  # one entry per delivered file
        run = (self.files().agg(F.max("intake_run")).first()[0] or 0) + 1
        taken = 0
        for feed, folder in landing.items():
            schema = schemas.RAW_TABLES[schemas.FEED_TABLES[feed]]
            listed = self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder).inputFiles()
            new = sorted(f for f in listed if (feed, f) not in known)
            if new:
                self._stage(feed, run, self.spark.read.schema(schema).parquet(*new))
                taken += len(new)
        return taken

    def _stage(self, feed: str, run: int, lines: DataFrame) -> None:
        batch = os.path.join(self.location, feed, f"batch={run:05}-{uuid.uuid4().hex}")
        source = F.input_file_name().alias("source_file")  # spelled as the listing spells it
        rows = lines.select("*", source).withColumn("order_date", feeds.feed_order_day(feed)).where(F.col("order_date") >= F.lit(self.cfg.start_date))
        sinks.publish(sinks.day_layout(rows), batch, partition_by="order_date")
        # Files are counted by their footers; no line is read a second time.
        read = lines.select(source).groupBy("source_file").agg(F.count("*").alias("rows_read"))
        staged = self.spark.read.schema("source_file string").parquet(batch).groupBy("source_file").agg(F.count("*").alias("rows_staged"))
        log = read.join(staged, "source_file", "left").select(
            F.lit(run).alias("intake_run"), F.lit(feed).alias("feed"), F.col("source_file").alias("file"), F.lit(batch).alias("batch"), "rows_read", F.coalesce("rows_staged", F.lit(0)).alias("rows_staged")
        )
        # A single file, because only the appearance of one file is a single step.
        log.coalesce(1).write.mode("append").parquet(self.log)
