"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import scratch_path


class Scratch:
    """Tables written once and read by later steps of the same job.

    A written table cuts the lineage, holds values that a second computation might
    number differently, and outlives the executors that made it. ``drop`` removes
    a table that no later step reads; it only accepts tables of this object.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self.count = 0
        self.paths: dict[int, str] = {}

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.count}"
        self.count += 1
        df.write.option("compression", "zstd").parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(stored)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
