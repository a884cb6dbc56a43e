"""Sets of tables that readers see all at once.

Every night writes its tables into a folder of its own, which nobody reads yet.
Publishing appends one small file to the location's log that names the table
folders; the file appears in a single step, so readers see either the whole
previous set or the whole new one, and a night that stops midway changes
nothing for them. Table folders are never written again once published, so a
publication can be taken back by naming the earlier folders once more.

Old folders stay until the storage's own retention rules remove them.
"""

from __future__ import annotations

import os
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordermesh import schemas
from ordermesh.operators.rows import changed_days, count_changes, on_days

LOG = "publication bigint, night string, follows bigint, table_name string, path string, rows bigint"


class Table(NamedTuple):
    path: str
    rows: int


class Publication(NamedTuple):
    """One set of tables; ``follows`` is the publication that taking this one back shows again."""

    number: int
    night: str
    follows: int | None
    tables: dict[str, Table]


class Publications:
    """What has been published at one location, newest last."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.log = os.path.join(location, "_publications")

    def entries(self) -> dict[int, Publication]:
        """All publications by number. The log has one row per night and table, so it is read whole."""
        try:
            rows = self.spark.read.schema(LOG).parquet(self.log).collect()
        except AnalysisException:
            return {}
        found: dict[int, Publication] = {}
        for r in sorted(rows, key=lambda r: r["publication"]):
            entry = found.setdefault(r["publication"], Publication(r["publication"], r["night"], r["follows"], {}))
            entry.tables[r["table_name"]] = Table(r["path"], r["rows"])
        return found

    def current(self) -> Publication | None:
        """The set that readers see."""
        return max(self.entries().values(), default=None, key=lambda p: p.number)

    def read(self, table: str, publication: Publication | None = None) -> DataFrame:
        """A table of the current set, or of an earlier one."""
        path = (publication or self.current()).tables[table].path
        if table in schemas.FACTS:
            schema = T.StructType.fromDDL(schemas.FACTS[table])
            return self.spark.read.schema(schema).parquet(path).select(*schema.names)
        return self.spark.read.parquet(path)

    def folder(self, night: str) -> str:
        """Where ``night`` writes its tables: the same folder until it publishes, so that it can be resumed."""
        return os.path.join(self.location, "nights", f"{night}-{max(self.entries(), default=0) + 1}")

    def _append(self, night: str, follows: int | None, tables: dict[str, Table]) -> Publication:
        number = max(self.entries(), default=0) + 1
        rows = [(number, night, follows, name, t.path, t.rows) for name, t in tables.items()]
        # A single file, because only the appearance of one file is a single step.
        self.spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(self.log)
        return Publication(number, night, follows, tables)

    def publish(self, night: str, tables: dict[str, Table]) -> Publication:
        """Show ``tables`` to readers in place of the current set."""
        current = self.current()
        return self._append(night, current.number if current else None, tables)

    def take_back(self) -> Publication:
        """Show the set before the current one again; nothing is built or copied."""
        current = self.current()
        if current is None or current.follows is None:
            raise ValueError(f"nothing was published before the current tables of {self.location}")
        earlier = self.entries()[current.follows]
        return self._append(earlier.night, earlier.follows, earlier.tables)

    def changes(self, old: Publication, new: Publication) -> DataFrame:
        """(table_name, rows, rows_added, rows_removed) of every table of ``new`` against ``old``.

        Rows are compared over all columns, and every copy of a repeated row
        counts. A table that ``old`` lacks is all new; a folder that both name is unchanged.
        Of tables with an ``order_date``, only days whose fingerprints differ are compared row by row.
        """
        before, after = {}, {}
        for name, table in new.tables.items():
            after[name] = self.read(name, new)
            before[name] = self.read(name, old) if name in old.tables else after[name].limit(0)
            if name in old.tables and old.tables[name].path == table.path:
                before[name] = after[name] = after[name].limit(0)
        rebuilt = [name for name in after if name in old.tables and old.tables[name].path != new.tables[name].path]
        dated = [name for name in rebuilt if "order_date" in after[name].columns and len(after[name].columns) > 1]
        for name, days in changed_days({n: before[n] for n in dated}, {n: after[n] for n in dated}).items():
            before[name], after[name] = on_days(before[name], days), on_days(after[name], days)
        parts = [
            count_changes(before[name], after[name]).selectExpr(f"'{name}' AS table_name", f"{table.rows}L AS rows", "rows_added", "rows_removed")
            for name, table in new.tables.items()
        ]
        return reduce(DataFrame.unionByName, parts)
