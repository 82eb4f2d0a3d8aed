"""Loading dump files into Parquet tables, each file exactly once.

A table folder holds three datasets:

* ``rows``: what is kept of the accepted files, in one folder per load;
* ``files``: the verdict on every judged file, with where a rejected one first fails;
* ``loads``: one row per finished load.

A load takes the files that no finished load has judged, writes their rows and verdicts
under an id of its own, and then its row in ``loads``, which makes both visible at once.
What a stopped load has written is never read, and the next load takes its files again, so
no file is skipped or repeated. The number of files written follows from the amount of
data, not from the number of dump files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import file_kind
from marquee.operators.joins import join_bounded
from marquee.schemas import LAYOUTS
from marquee.sources.dump import dump_file_status, typed_lines
from marquee.sources.loaders import materialize

FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("line_count", T.LongType()),
    T.StructField("last_line_no", T.IntegerType()),
    T.StructField("invalid_lines", T.LongType()),
    T.StructField("first_invalid_line_no", T.IntegerType()),
    T.StructField("accepted", T.BooleanType()),
])

LOAD = T.StructField("load", T.StringType())


def typed_schema(kind: str) -> T.StructType:
    """File position, then the layout's columns."""
    return T.StructType([T.StructField("file_name", T.StringType()),
                         T.StructField("line_no", T.IntegerType()), *LAYOUTS[kind].schema.fields])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _read_finished(spark: SparkSession, table_path: str, dataset: str, schema: T.StructType) -> DataFrame:
    finished = _read(spark, f"{table_path}/loads", T.StructType([LOAD]))
    stored = _read(spark, f"{table_path}/{dataset}", T.StructType([*schema.fields, LOAD]))
    return stored.join(finished, LOAD.name, "left_semi").select(*schema.fieldNames())


def read_rows(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The rows of all finished loads."""
    return _read_finished(spark, table_path, "rows", schema)


def read_typed_table(spark: SparkSession, table_path: str, kind: str) -> DataFrame:
    """The typed rows loaded so far, in layout order."""
    return read_rows(spark, table_path, typed_schema(kind))


def judged_files(spark: SparkSession, table_path: str) -> DataFrame:
    """The verdict on every file judged so far."""
    return _read_finished(spark, table_path, "files", FILES_SCHEMA)


def rejected_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Files recorded as rejected, with their first invalid line."""
    return judged_files(spark, table_path).where(~F.col("accepted"))


def _finish(spark: SparkSession, table_path: str, load: str) -> None:
    spark.range(0, 1, 1, 1).select(F.lit(load).alias(LOAD.name)).write.mode("append").parquet(f"{table_path}/loads")


def load_new_files(spark: SparkSession, dump_lines: DataFrame, kind: str, table_path: str,
                   keep: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Load the files of one kind that the table at ``table_path`` has not judged yet.

    ``keep`` turns the typed rows of the accepted files into the rows to store; without it
    they are stored as they are. Lines of a judged file are ignored when the file has come
    again whole. A file that arrives in parts would have been judged by its first part
    alone, so other lines raise ``ValueError``. Without a new file nothing is written.
    """
    lines = dump_lines.where(file_kind("file_name") == F.lit(kind))
    extent = [F.count(F.lit(1)).alias("line_count"), F.max("line_no").alias("last_line_no")]
    arrived = materialize(lines.groupBy("file_name").agg(*extent))
    judged = judged_files(spark, table_path)
    known = judged.select("file_name", F.struct("line_count", "last_line_no").alias("known"))
    in_parts = (arrived.join(known, "file_name")
                .where(F.struct("line_count", "last_line_no") != F.col("known")).select("file_name").limit(5).collect())
    if in_parts:
        raise ValueError("dump files arrived in parts: " + ", ".join(r.file_name for r in in_parts))
    new_files = materialize(arrived.join(judged, "file_name", "left_anti"))
    if not new_files.limit(1).count():
        return
    load = f"load-{uuid.uuid4().hex}"
    new_lines = join_bounded(lines, new_files.select("file_name"), "file_name", "left_semi")
    verdicts = materialize(dump_file_status(new_lines).join(new_files.select("file_name", "last_line_no"), "file_name"))
    accepted = verdicts.where("accepted").select("file_name")
    rows = typed_lines(join_bounded(lines, accepted, "file_name", "left_semi"), kind)
    (keep(rows) if keep else rows).write.parquet(f"{table_path}/rows/{LOAD.name}={load}")
    verdicts.select(*FILES_SCHEMA.fieldNames()).write.parquet(f"{table_path}/files/{LOAD.name}={load}")
    _finish(spark, table_path, load)


def ingest_dump_kind(spark: SparkSession, dump_lines: DataFrame, kind: str, table_path: str) -> DataFrame:
    """Load the new files of one kind and return the whole typed table."""
    load_new_files(spark, dump_lines, kind, table_path)
    return read_typed_table(spark, table_path, kind)
