"""Landing folders read as one stream of transaction rows.

Each landing source is a path, or a pattern of paths, of Parquet files or
folders of part files, read with Spark's file stream source. The checkpoint of the query that
consumes it records which files were taken, so each file is processed once
across restarts. Sources may differ in schema (a delivery with a widened
amount, an extra delivery timestamp); every source is aligned by column
name to one output schema before the union.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class LandingSource:
    """Where Parquet files or folders of them arrive, and their schema."""

    path: str
    schema: T.StructType | None = None

    def file_schema(self, spark: SparkSession) -> T.StructType:
        """The given schema, or the one of the files already present."""
        if self.schema is not None:
            return self.schema
        return spark.read.parquet(self.path).schema


def landing_stream(
    spark: SparkSession,
    sources: Sequence[LandingSource],
    output: T.StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Union of the sources' file streams, aligned by name to ``output``."""
    streams = []
    for source in sources:
        reader = spark.readStream.schema(source.file_schema(spark))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = reader.parquet(source.path)
        streams.append(stream.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in output.fields]))
    out = streams[0]
    for stream in streams[1:]:
        out = out.unionByName(stream)
    return out


def widened_schema(schema: T.StructType, drop: Sequence[str] = ()) -> T.StructType:
    """A transaction schema with FLOAT amounts widened to DOUBLE."""
    fields = []
    for f in schema.fields:
        if f.name in drop:
            continue
        dtype = T.DoubleType() if isinstance(f.dataType, T.FloatType) else f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)
