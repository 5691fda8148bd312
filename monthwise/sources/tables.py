"""Day-partitioned Parquet tables that a job can rewrite one date range at a time.

A table lives at a folder path and is registered in the session catalog
under a name derived from that path, so a new process finds the same data
again. Each table object looks once for days that other processes wrote.
Replacing a range:

1. rows are restricted to the range and aligned to the table's columns by
   name, with the table's types;
2. the table's own partition overwrite mode, ``dynamic``, makes the write
   replace exactly the days that receive rows;
3. days of the range that still hold old rows but received none are emptied
   with a static-partition overwrite of no rows.

The days written and their rows are observed after the last shuffle of the
write itself, so no extra pass over the data is needed and a repeated map task
counts once. The result is repeatable, not atomic across
days: after a failure, re-run the range.

A table can take on columns that a source gains, and wider types. Files written
before stay as they are; their rows read as null in new columns.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.functions.dates import check_range
from monthwise.functions.transactions import pack_text, unpack_text
from monthwise.session import path_exists, remove_folder


@dataclass(frozen=True)
class RunMetrics:
    """What one write step reports: its range, rows written and target table."""

    partition_start: str
    partition_end: str
    row_count: int
    table: str
    days_written: tuple[dt.date, ...] = ()
    days_emptied: tuple[dt.date, ...] = ()
    columns_added: tuple[str, ...] = ()


# Types whose values the second type holds exactly, also when read from old files.
WIDER = {
    ("tinyint", "smallint"), ("tinyint", "int"), ("tinyint", "bigint"), ("smallint", "int"), ("smallint", "bigint"), ("int", "bigint"),
    ("tinyint", "double"), ("smallint", "double"), ("int", "double"), ("float", "double"),
}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _parse_partition(spec: str, column: str) -> dt.date | None:
    for part in spec.split("/"):
        key, _, value = part.partition("=")
        if key == column:
            return None if value == "__HIVE_DEFAULT_PARTITION__" else dt.date.fromisoformat(value)
    return None


def _literal(value: object) -> str:
    """A partition value as a SQL literal."""
    return str(value) if isinstance(value, int) else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class DayTable:
    """A Parquet table at ``path`` partitioned by the DATE column ``day_col``.

    ``schema`` lists the columns in their logical order, including
    ``day_col``; reads give them back in that order. ``storage_order`` is the
    storage order Spark uses (partition column last).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        day_col: str,
        name: str | None = None,
        extra_partitions: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.day_col = day_col
        self.extra_partitions = tuple(extra_partitions)
        digest = hashlib.sha1(self.path.encode()).hexdigest()[:16]
        self.name = name or f"monthwise_{digest}"
        self._partition_cols = (day_col, *self.extra_partitions)
        self._ready = False

    # ----------------------------------------------------------------- layout
    @property
    def data_columns(self) -> list[T.StructField]:
        return [f for f in self.schema.fields if f.name not in self._partition_cols]

    @property
    def storage_order(self) -> list[str]:
        return [f.name for f in self.data_columns] + list(self._partition_cols)

    def _ddl(self) -> str:
        fields = self.data_columns + [self.schema[c] for c in self._partition_cols]
        return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in fields)

    # --------------------------------------------------------------- creation
    def ensure(self) -> DayTable:
        """Create the table if absent; pick up partitions another process wrote."""
        if self._ready:
            return self
        self._ready = True
        parts = ", ".join(_quote(c) for c in self._partition_cols)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote(self.name)} ({self._ddl()}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd') PARTITIONED BY ({parts}) LOCATION '{self.path}'"
        )
        try:
            self.spark.sql(f"ALTER TABLE {_quote(self.name)} RECOVER PARTITIONS")
        except Exception as error:
            # A table whose folder does not exist yet has nothing to recover.
            if "FileNotFoundException" not in str(error) and "does not exist" not in str(error):
                raise
        return self

    @classmethod
    def like(
        cls,
        spark: SparkSession,
        path: str,
        frame: DataFrame,
        day_col: str,
        name: str | None = None,
        extra_partitions: Sequence[str] = (),
    ) -> DayTable:
        """A table with a frame's schema plus a DATE ``day_col``, created if absent.

        An existing table keeps its own columns and their order.
        """
        found = cls.existing(spark, path, day_col, name, extra_partitions)
        if found:
            return found
        fields = list(frame.schema.fields)
        names = {f.name for f in fields}
        if day_col not in names:
            fields.append(T.StructField(day_col, T.DateType(), True))
        for extra in extra_partitions:
            if extra not in names:
                raise ValueError(f"partition column {extra} is not in the frame")
        return cls(spark, path, T.StructType(fields), day_col, name, extra_partitions).ensure()

    @classmethod
    def existing(cls, spark: SparkSession, path: str, day_col: str, name: str | None = None, extra_partitions: Sequence[str] = ()) -> DayTable | None:
        """The table at ``path`` with its own schema, or None if there is none yet."""
        probe = cls(spark, path, T.StructType([]), day_col, name, extra_partitions)
        if spark.catalog.tableExists(probe.name):
            schema = spark.table(probe.name).schema
        elif not path_exists(spark, path):
            return None
        elif path_exists(spark, probe._grown_path):
            versions = spark.read.parquet(probe._grown_path)
            schema = T.StructType.fromJson(json.loads(versions.orderBy(F.desc("noted")).first()["schema"]))
        else:
            try:
                schema = spark.read.parquet(path).schema
            except AnalysisException as error:
                # A folder without files is no table yet.
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
                return None
            # Folder names carry no types: "7" is a label like any other.
            schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in extra_partitions else f for f in schema])
        return cls(spark, path, schema, day_col, name, extra_partitions).ensure()

    # ------------------------------------------------------------------ reads
    def read(self, start=None, end=None) -> DataFrame:
        """The table's rows in logical column order; a range prunes partitions."""
        return self.read_ranges([check_range(start, end)] if start is not None or end is not None else None)

    def read_ranges(self, ranges: Sequence[tuple[dt.date, dt.date]] | None) -> DataFrame:
        """Rows of several date ranges, ends included; only their days are read."""
        self.ensure()
        df = self.spark.table(self.name)
        if ranges is not None:
            wanted = F.lit(False)
            for first, last in ranges:
                wanted = wanted | F.col(self.day_col).between(F.lit(first), F.lit(last))
            df = df.where(wanted)
        return df.select(*[f.name for f in self.schema.fields])

    def days(self, start=None, end=None) -> list[dt.date]:
        """Days that hold a partition, from the catalog (no data is read)."""
        self.ensure()
        specs = self.spark.sql(f"SHOW PARTITIONS {_quote(self.name)}").collect()
        found = {_parse_partition(row[0], self.day_col) for row in specs}
        found.discard(None)
        if start is not None or end is not None:
            first, last = check_range(start, end)
            found = {d for d in found if first <= d <= last}
        return sorted(found)

    # ----------------------------------------------------------------- schema
    @property
    def _grown_path(self) -> str:
        """Where the columns are noted once they differ from those of the first files."""
        return f"{self.path}_columns"

    def fit(self, frame: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
        """Make table and frame fit each other, losing no column of either.

        The table takes on the frame's new columns and wider types. Columns that
        the frame lacks are null in it. Returns the frame and the names of the
        table's new columns. A column whose type conflicts with the stored one is
        an error, and then nothing has changed.
        """
        self.ensure()
        stored = {f.name.lower(): f for f in self.schema}
        added, wider, conflicts = [], {}, []
        for field in frame.schema:
            own = stored.get(field.name.lower())
            if own is None:
                added.append(T.StructField(field.name, field.dataType))
                continue
            types = own.dataType.simpleString(), field.dataType.simpleString()
            if types in WIDER:
                wider[own.name] = field.dataType
            elif types[0] != types[1] and types[::-1] not in WIDER:
                conflicts.append(f"{own.name} is {types[0]}, not {types[1]}")
        if conflicts:
            raise ValueError(f"columns conflict with those of {self.path}: {'; '.join(conflicts)}")
        if added or wider:
            self._redefine(T.StructType([T.StructField(f.name, wider.get(f.name, f.dataType)) for f in self.schema] + added))
        lacking = {f.name: F.lit(None).cast(f.dataType) for f in self.schema if f.name.lower() not in {c.lower() for c in frame.columns}}
        return frame.withColumns(lacking), tuple(f.name for f in added)

    def _redefine(self, schema: T.StructType) -> None:
        """Give the table other columns. Its files are not touched."""
        noted = self.spark.createDataFrame([(time.time_ns(), schema.json())], "noted long, schema string")
        noted.coalesce(1).write.mode("append").parquet(self._grown_path)
        # The catalog holds a definition only; dropping it leaves the files where they are.
        self.spark.sql(f"DROP TABLE {_quote(self.name)}")
        self.schema, self._ready = schema, False
        self.ensure()

    # ----------------------------------------------------------------- writes
    def _align(self, frame: DataFrame) -> DataFrame:
        """Select the table's columns by name, cast to the table's types.

        Frame and table must have the same columns; ``fit`` sees to that.
        """
        own, given = ({c.lower() for c in columns} for columns in (self.schema.names, frame.columns))
        if own != given:
            raise ValueError(f"frame lacks columns {sorted(own - given)} and has unknown ones {sorted(given - own)}")
        return frame.select(
            *[F.col(name).cast(self.schema[name].dataType).alias(name) for name in self.storage_order]
        )

    def _write(self, frame: DataFrame, overwrite: bool, spread: bool = False) -> tuple[int, list[dt.date]]:
        """Write aligned rows; ``spread`` tells that they are already spread by day."""
        # Spread large days over several writers; small days share one.
        balanced = frame if spread else self._by_day(frame)
        observation = Observation()
        observed = balanced.observe(
            observation,
            F.count(F.lit(1)).alias("row_count"),
            F.collect_set(self.day_col).alias("days"),
        )
        observed.write.insertInto(self.name, overwrite=overwrite)
        if frame.sparkSession is not self.spark:
            # Written from another session: drop this session's cached listing.
            self.spark.catalog.refreshTable(self.name)
        try:
            metrics = observation.get
        except Exception:
            # Spark drops the observation when it proves the input empty and
            # skips execution; confirm that (cheap then) instead of guessing.
            if not frame.isEmpty():
                raise
            return 0, []
        return int(metrics.get("row_count", 0) or 0), sorted(metrics.get("days") or [])

    def _by_day(self, frame: DataFrame) -> DataFrame:
        """Aligned rows spread by day; their texts travel packed."""
        texts = [f.name for f in self.data_columns if f.dataType == T.StringType()]
        packed = frame.withColumns({c: pack_text(F.col(_quote(c))) for c in texts})
        return packed.hint("rebalance", self.day_col).withColumns({c: unpack_text(F.col(_quote(c))) for c in texts})

    def _empty_day(self, day: dt.date, **part: object) -> None:
        """Remove a day's rows by overwriting its partition with no rows.

        ``part`` names values of extra partition columns; only their rows go.
        """
        within = "".join(f", {_quote(c)} = {_literal(value)}" for c, value in part.items())
        nulls = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote(f.name)}" for f in self.data_columns
        )
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {_quote(self.name)} "
            f"PARTITION ({_quote(self.day_col)} = DATE'{day.isoformat()}'{within}) "
            f"SELECT {nulls} WHERE false"
        )

    def _empty_left(self, days: set[dt.date], written: Sequence[dt.date]) -> tuple[dt.date, ...]:
        """Empty those of ``days`` that received no rows and still hold old ones."""
        stale = sorted((days & set(self.days())) - set(written))
        if not stale:
            return ()
        held = self.spark.table(self.name).where(F.col(self.day_col).isin(stale)).select(self.day_col).distinct().collect()
        left = tuple(sorted(row[0] for row in held))
        for day in left:
            self._empty_day(day)
        return left

    def replace_range(self, frame: DataFrame, start, end, spread: bool = False) -> RunMetrics:
        """Make days ``[start, end]`` hold exactly ``frame``'s rows of those days.

        Days outside the range are left alone, including any rows ``frame``
        has there. A day of the range that receives no rows loses its old ones.
        With ``spread``, rows come spread by day and are written as they are.
        """
        if self.extra_partitions:
            raise ValueError("replace_range needs a table partitioned by day only")
        first, last = check_range(start, end)
        self.ensure()
        rows = self._align(frame).where(F.col(self.day_col).between(F.lit(first), F.lit(last)))
        count, written = self._write(rows, True, spread)
        emptied = self._empty_left(set(self.days(first, last)), written)
        return RunMetrics(first.isoformat(), last.isoformat(), count, self.name, tuple(written), emptied)

    def delete_range(self, start, end) -> RunMetrics:
        """Remove every row dated in ``[start, end]``; other days stay."""
        return self.replace_range(self.read().limit(0), start, end)

    def replace_day_set(self, frame: DataFrame, days: Sequence[dt.date], spread: bool = False) -> RunMetrics:
        """Make each listed day hold exactly ``frame``'s rows of that day.

        Other days are untouched. ``days`` is a set of calendar days, small
        enough to travel as a literal filter.
        """
        self.ensure()
        wanted = sorted(set(days))
        if not wanted:
            return RunMetrics("", "", 0, self.name)
        rows = self._align(frame).where(F.col(self.day_col).isin(wanted))
        count, written = self._write(rows, True, spread)
        stale = self._empty_left(set(wanted), written)
        return RunMetrics(
            wanted[0].isoformat(), wanted[-1].isoformat(), count, self.name, tuple(written), stale
        )

    def day_counts(self, start=None, end=None) -> DataFrame:
        """Rows per stored day (a scan of the day column only)."""
        return (
            self.read(start, end)
            .groupBy(self.day_col)
            .agg(F.count(F.lit(1)).alias("row_count"))
        )

    def replace_days(self, frame: DataFrame) -> RunMetrics:
        """Replace exactly the partitions that receive rows; leave all others.

        For tables with extra partition columns (e.g. a batch id), this makes
        a replayed batch overwrite its own earlier output.
        """
        self.ensure()
        count, written = self._write(self._align(frame), overwrite=True)
        first = written[0].isoformat() if written else ""
        last = written[-1].isoformat() if written else ""
        return RunMetrics(first, last, count, self.name, tuple(written))

    def replace_part(self, frame: DataFrame, column: str, value: object) -> RunMetrics:
        """Make an extra partition column's ``value`` hold exactly ``frame``'s rows, on all days.

        Rows of other values stay, also on the same days.
        """
        self.ensure()
        held = self.spark.table(self.name).where(F.col(column) == F.lit(value)).select(self.day_col).distinct().collect()
        done = self.replace_days(frame.withColumn(column, F.lit(value)))
        emptied = tuple(sorted({row[0] for row in held} - set(done.days_written)))
        for day in emptied:
            self._empty_day(day, **{column: value})
        return replace(done, days_emptied=emptied)

    def remove_matching(self, keys: DataFrame, derived: bool = False) -> int:
        """Remove all rows that equal a row of ``keys`` in its columns; return their number.

        Only partitions that hold such rows are written again. What stays of them
        is first written beside the table, so a run that stops halfway loses nothing.
        With ``derived``, rows can be computed again, and each day is replaced at once.
        A file holds one day, so rows read from files are spread by day already.
        """
        self.ensure()
        parts = list(self._partition_cols)
        counts = self.spark.table(self.name).join(keys, keys.columns, "left_semi").groupBy(*parts).count().collect()
        if not counts:
            return 0
        days = sorted({row[self.day_col] for row in counts})
        beside = None
        # One entry for each day, and each delivery or batch of it.
        touched = self.spark.createDataFrame([tuple(row)[:-1] for row in counts], self.spark.table(self.name).select(*parts).schema)
        held = self.spark.table(self.name).where(F.col(self.day_col).isin(days)).join(F.broadcast(touched), parts, "left_semi")
        kept = held.join(keys, keys.columns, "left_anti")
        if derived and not self.extra_partitions:
            left = {(day,) for day in self._write(self._align(kept), overwrite=True, spread=True)[1]}
        else:
            beside = f"{self.path}_kept/{time.time_ns()}"
            kept.write.option("compression", "zstd").parquet(beside)
            kept = self.spark.read.schema(held.schema).parquet(beside)
            self._write(self._align(kept), overwrite=True, spread=True)
            left = {tuple(row) for row in kept.select(*parts).distinct().collect()}
        for row in counts:
            if tuple(row)[:-1] not in left:
                self._empty_day(row[self.day_col], **{c: row[c] for c in self.extra_partitions})
        if beside:
            remove_folder(self.spark, beside)
        return sum(row["count"] for row in counts)

    def append(self, frame: DataFrame) -> RunMetrics:
        """Append rows by name, coercing to the table's types."""
        self.ensure()
        count, written = self._write(self._align(frame), overwrite=False)
        first = written[0].isoformat() if written else ""
        last = written[-1].isoformat() if written else ""
        return RunMetrics(first, last, count, self.name, tuple(written))
