"""Pincode geography: the lookup built from the pincode sheet and its joins.

The sheet is dirty: a few rows repeat verbatim and one pincode is listed under
two districts. The lookup therefore keeps only pincodes with exactly one
distinct sheet row; an ambiguous pincode resolves to nothing rather than
duplicating fact rows. Because the lookup's key is unique, a left join with it
can never change a fact table's row count.

The sheet does not grow with the order feeds (a few thousand rows), so it is
broadcast, but only after its size is checked against
``EtlConfig.broadcast_row_limit``; beyond that the join falls back to a
shuffle join that Spark plans on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.config import DEFAULT, EtlConfig
from ordermesh.sources.sinks import work_root

ROLE_COLUMNS = {
    "delivery": ("delivery_district", "delivery_state", "delivery_state_code"),
    "seller": ("seller_district", "seller_state", "seller_state_code"),
}


def sized_broadcast(df: DataFrame, row_limit: int) -> DataFrame:
    """Hint ``df`` for broadcast only when it holds at most ``row_limit`` rows."""
    n = df.count()
    return F.broadcast(df) if n <= row_limit else df


# Join keys of NULL are replaced by one of this many never-matching values.
NULL_KEY_SPREAD = 1024


#: What shipments carry in place of an unreadable pincode; the sheet never lists it.
NO_PINCODE = "-1"


def spread_null_key(key: Column, df: DataFrame) -> Column:
    """``key``, or for a NULL key a value that matches nothing, spread by a hash of the row.

    In a shuffle join every NULL key hashes to the same reducer; if a third of
    the rows lack the key, that one task gets a third of the data. The
    replacement starts with a NUL character (never part of a real key) and
    carries a deterministic hash of the row, so a re-run stage routes every
    row exactly as before.
    """
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(NULL_KEY_SPREAD))
    return F.coalesce(key, F.concat(F.lit("\u0000"), spread.cast("string")))


def unique_pincode_rows(sheet: DataFrame) -> DataFrame:
    """One row per pincode that has exactly one distinct sheet entry (verbatim repeats collapse)."""
    distinct_rows = sheet.select("pincode", "district_name", "state_name", "state_code").distinct()
    return (
        distinct_rows.groupBy("pincode")
        .agg(
            F.count(F.lit(1)).alias("_entries"),
            F.max("district_name").alias("district_name"),
            F.max("state_name").alias("state_name"),
            F.max("state_code").alias("state_code"),
        )
        .where(F.col("_entries") == 1)
        .drop("_entries")
    )


@dataclass
class PincodeLookup:
    """The unambiguous pincode lookup, size-checked for broadcast once per job."""

    table: DataFrame
    broadcast: bool = True

    @classmethod
    def build(cls, sheet: DataFrame, cfg: EtlConfig = DEFAULT) -> "PincodeLookup":
        """De-duplicate the sheet once, checkpoint it to the shared folder, and size-check it.

        The checkpoint (reliable, not local) means the two role joins of a
        fact and every later job of the run scan the small result instead of
        re-running the de-duplication, and a lost executor cannot lose it.
        """
        work_root(sheet.sparkSession)
        unique = unique_pincode_rows(sheet).checkpoint(eager=True)
        return cls(sized_broadcast(unique, cfg.broadcast_row_limit), unique.count() <= cfg.broadcast_row_limit)

    def attach(self, df: DataFrame, pincode: Column | str, role: str) -> DataFrame:
        """Left-join the role's district, state and state code on ``pincode`` (exact match)."""
        district, state, code = ROLE_COLUMNS[role]
        key = f"_pin_{role}"
        side = self.table.select(
            F.col("pincode").alias(key),
            F.col("district_name").alias(district),
            F.col("state_name").alias(state),
            F.col("state_code").alias(code),
        )
        pin = F.col(pincode) if isinstance(pincode, str) else pincode
        if not self.broadcast:
            pin = spread_null_key(F.nullif(pin, F.lit(NO_PINCODE)), df)
        joined = df.withColumn(key, pin).join(side, on=key, how="left")
        return joined.drop(key)


def duplicated_pincodes(sheet: DataFrame) -> DataFrame:
    """Pincodes listed on two or more sheet rows, with row and distinct-entry counts."""
    return (
        sheet.where(F.col("pincode").isNotNull())
        .groupBy("pincode")
        .agg(
            F.count(F.lit(1)).alias("sheet_rows"),
            # A struct with NULL fields is itself non-NULL, so NULL names count as values.
            F.count_distinct(F.struct("district_name", "state_name", "state_code")).alias("distinct_entries"),
        )
        .where(F.col("sheet_rows") >= 2)
    )
