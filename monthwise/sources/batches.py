"""A day-partitioned table that takes small batches and packs finished ones.

Each batch writes partitions of its own, so that a replayed batch replaces its
rows. Left alone, files would grow with every batch. Packing moves all finished
batches into plain day partitions and starts an empty table for later ones; what
a reader has to list then depends on the days, not on how many batches came.

One note in the table's log switches readers from the old batches to the packed
rows. The rows of the touched days are complete beside the table by then, so a
packing that stops halfway is finished by whoever reads next, and no row counts
twice or is missed. Folders of old batches are no longer read.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.session import path_exists, remove_folder
from monthwise.sources.tables import DayTable

_LOG = "noted long, batches string, merged string, days array<date>, done boolean"


class BatchedTable:
    """Rows at ``path`` by day and by the LONG column ``batch_col``."""

    def __init__(self, spark: SparkSession, path: str, day_col: str, batch_col: str) -> None:
        self.spark, self.path, self.day_col, self.batch_col = spark, path.rstrip("/"), day_col, batch_col

    def _log(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.path}_log"):
            return self.spark.createDataFrame([], _LOG)
        return self.spark.read.schema(_LOG).parquet(f"{self.path}_log")

    def _note(self, *row: object) -> None:
        self.spark.createDataFrame([(time.time_ns(), *row)], _LOG).coalesce(1).write.mode("append").parquet(f"{self.path}_log")

    def _batches_path(self) -> str:
        """Where new batches go; finishes a packing that stopped."""
        last = self._log().orderBy(F.desc("noted")).first()
        if last is None:
            return self.path
        if not last["done"]:
            rows = self.spark.read.parquet(last["merged"])
            packed = DayTable.like(self.spark, f"{self.path}_packed", rows, self.day_col)
            packed.replace_day_set(packed.fit(rows)[0], last["days"])
            self._note(last["batches"], last["merged"], [], True)
        return last["batches"]

    def batches(self, schema: T.StructType | None = None) -> DayTable | None:
        """The table of batches that are not packed yet; created with ``schema`` if absent."""
        path = self._batches_path()
        found = DayTable.existing(self.spark, path, self.day_col, extra_partitions=(self.batch_col,))
        if found or schema is None:
            return found
        return DayTable(self.spark, path, schema, self.day_col, extra_partitions=(self.batch_col,)).ensure()

    def parts(self) -> list[DayTable]:
        """The tables that hold all rows together."""
        batches = self.batches()
        packed = DayTable.existing(self.spark, f"{self.path}_packed", self.day_col)
        return [table for table in (packed, batches) if table]

    def ever_used(self) -> list[DayTable]:
        """``parts`` and the tables of batches packed before."""
        old = {self.path, *(row["batches"] for row in self._log().select("batches").distinct().collect())} - {self._batches_path()}
        found = (DayTable.existing(self.spark, path, self.day_col, extra_partitions=(self.batch_col,)) for path in sorted(old))
        return self.parts() + [table for table in found if table]

    def pack(self, before: int) -> int:
        """Pack all batches below ``before``; return how many days that touched.

        Rows of later batches are left behind: call it only where these are
        still to be written, as at the start of batch ``before``.
        """
        batches = self.batches()
        days = batches.days() if batches else []
        if not days:
            return 0
        rows = batches.read().where(F.col(self.batch_col).cast("long") < before).drop(self.batch_col)
        packed = DayTable.like(self.spark, f"{self.path}_packed", rows, self.day_col)
        rows, _ = packed.fit(rows)
        merged = f"{self.path}_merged/{time.time_ns()}"
        earlier = packed.read().where(F.col(self.day_col).isin(days))
        rows.unionByName(earlier).write.parquet(merged)
        self._note(f"{self.path}-{time.time_ns()}", merged, days, False)
        self._batches_path()
        remove_folder(self.spark, merged)
        return len(days)
