"""Row-level helpers shared by the reports."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count of 0 or less vanish).

    A count is first split into chunks of at most ``chunk`` copies, one row per
    chunk, and each chunk is then exploded, so no single row ever carries an
    array longer than ``chunk`` however large the count is. ``count_col`` is
    dropped from the output.
    """
    n = F.col(count_col).cast("long")
    chunks = F.when(n > 0, F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long")))
    per_chunk = df.withColumn("_chunk", F.explode(chunks))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)
    out = per_chunk.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    return out.drop(count_col, "_chunk", "_copy")


def day_fingerprints(lines: DataFrame) -> DataFrame:
    """(order_date, lines, total, mixed): sums of two hashes over each day's lines.

    Every copy of a line adds to the sums and their order does not matter. A
    NULL is hashed together with its place, so it cannot pass for another.
    """
    values = [x for c in lines.columns if c != "order_date" for x in (F.col(c), F.col(c).isNull())]
    hashed = lines.select("order_date", F.xxhash64(*values).cast("decimal(20,0)").alias("a"), F.hash(*values).cast("bigint").alias("b"))
    return hashed.groupBy("order_date").agg(F.count("*").alias("lines"), F.sum("a").cast("decimal(38,0)").alias("total"), F.sum("b").alias("mixed"))


def changed_days(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> dict[str, list[dt.date | None]]:
    """For every table of ``after``, the values of ``order_date`` whose rows are not those of ``before``.

    Both hold the same tables. Each is read once and nothing but one row per day and table is moved.
    """
    prints = [day_fingerprints(df).select(F.lit(name).alias("name"), "*") for side in (before, after) for name, df in side.items()]
    if not prints:
        return {}
    every = reduce(DataFrame.unionByName, prints)
    changed = every.groupBy(*every.columns).count().where("count = 1").select("name", "order_date").distinct()
    days: dict[str, list[dt.date | None]] = {name: [] for name in after}
    for r in changed.collect():  # at most one row per table and calendar day
        days[r["name"]].append(r["order_date"])
    return days


def on_days(df: DataFrame, days: list[dt.date | None]) -> DataFrame:
    """The rows of ``df`` on the given days; None stands for rows without a day."""
    dated = F.col("order_date").isin([d for d in days if d is not None])
    return df.where(dated | F.col("order_date").isNull() if None in days else dated)


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row (rows_added, rows_removed): how two versions of a table differ as multisets.

    Rows are equal if all columns are, NULL being equal to NULL. Copies of a row
    are counted on each side and only the difference of the counts is a change,
    so their order and place do not matter, and equal rows are combined before
    they move.
    """
    signed = after.withColumn("_sign", F.lit(1)).unionByName(before.withColumn("_sign", F.lit(-1)))
    surplus = signed.groupBy(*after.columns).agg(F.sum("_sign").alias("_surplus"))
    total = lambda n: F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)).cast("bigint")
    return surplus.agg(total(F.col("_surplus")).alias("rows_added"), total(-F.col("_surplus")).alias("rows_removed"))
