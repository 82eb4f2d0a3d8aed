"""Typed catalogue tables stored as Parquet, one dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import DUMP_LINES, TABLE_SCHEMAS

# Declared layouts of the stored tables: reading with them skips schema inference.
STORED_SCHEMAS = {**TABLE_SCHEMAS, "dump_lines": DUMP_LINES}

CATALOGUE_TABLES = ("title_basics", "title_ratings", "title_crew", "name_basics")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, read with its declared layout when it has one."""
    schema = STORED_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(data_dir, name))
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_catalogue(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four typed catalogue tables by name."""
    return {name: read_table(spark, data_dir, name) for name in CATALOGUE_TABLES}
