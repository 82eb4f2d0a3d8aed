"""Tables replaced whole by new versions, for refreshes that rewrite them in place.

Every version has a data folder of its own; ``<root>/versions`` is an append-only log of
the committed ones, written only after a version's data is complete. Readers take the
highest logged version, so a reader never sees a half-written table, and a refresh
stopped before its log entry leaves the old version current.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "versions"
LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("folder", T.StringType())])


def current_version(spark: SparkSession, root: str) -> Row | None:
    """Number and folder of the newest version, or None for a table never written."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/{LOG}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.agg(F.max(F.struct("version", "folder")).alias("newest")).first().newest


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The current version's rows, or None when there is none."""
    newest = current_version(spark, root)
    return None if newest is None else spark.read.schema(schema).parquet(f"{root}/{newest.folder}")


def read_current_tables(spark: SparkSession, root: str, schemas: dict[str, T.StructType]) -> dict[str, DataFrame] | None:
    """The tables that were last committed together, by name, or None when there are none."""
    newest = current_version(spark, root)
    if newest is None:
        return None
    return {name: spark.read.schema(schema).parquet(f"{root}/{newest.folder}/{name}") for name, schema in schemas.items()}


def commit_version(spark: SparkSession, data: DataFrame | dict[str, DataFrame], root: str) -> int:
    """Write the next version, one table or several by name, and log it; returns its number."""
    newest = current_version(spark, root)
    version = 1 if newest is None else newest.version + 1
    folder = f"data-{uuid.uuid4().hex}"
    if isinstance(data, DataFrame):
        data.write.parquet(f"{root}/{folder}")
    else:
        for name, df in data.items():
            df.write.parquet(f"{root}/{folder}/{name}")
    entry = spark.range(0, 1, 1, 1).select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"))
    entry.write.mode("append").parquet(f"{root}/{LOG}")
    return version
