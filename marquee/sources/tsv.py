"""Raw dump files on storage: reading them as dump lines and writing tables as them.

``read_dump_files`` gives every line its exact 1-based number in its file, without a window
over a whole file (a file may hold a large share of all lines). Spark reads a file in
splits, and within a split the rows arrive in file order. The scan is written once, each
line with its split and an id that grows within the split; line numbers then follow from
the small table of splits, joined to that copy, so they never depend on a second scan
cutting the files alike. Files are told apart by their whole path.

No quoting and no header handling: every line is data, as the dump layout says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import render_line, split_fields
from marquee.operators.joins import join_bounded
from marquee.schemas import LAYOUTS
from marquee.scratch import Scratch
from marquee.sources.dump import line_label, typed_columns


def read_dump_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Dump lines of the given TSV files (paths, folders or globs), numbered per file.

    Returns ``path, line_id, file_name, line_no, line``; a line id follows from the path
    and the line number alone.
    """
    scratch = Scratch(spark, "dump-lines")
    raw = scratch.write(spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(paths)
                        .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
                                F.col("_metadata.file_name").alias("file_name"),
                                F.col("_metadata.file_block_start").alias("split"),
                                F.monotonically_increasing_id().alias("_id")))
    splits = raw.groupBy("path", "split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = scratch.write(splits.select("path", "split", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    line_no = (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int")
    return (join_bounded(raw, offsets, ["path", "split"])
            .select("path", F.xxhash64("path", line_no).alias("line_id"), "file_name", line_no.alias("line_no"), "line"))


def render_tsv(df: DataFrame) -> DataFrame:
    """A typed table as dump text, one ``value`` column per line (null as the marker)."""
    return df.select(render_line(df.schema, empty_list=",").alias("value"))


def exported_lines(df: DataFrame, kind: str) -> DataFrame:
    """Each row of a typed table with its dump line: ``id, line``, the id being its first column.

    The format has no quoting, so some rows have no line that loads as an equal row: text
    with a tab or a line break, text that reads ``\\N``, a list that ends in an empty item,
    an empty last field. Their ``line`` is null. Each line is judged by loading it.
    """
    layout = LAYOUTS[kind]
    columns = layout.schema.fieldNames()
    lines = (df.select(F.struct(*columns).alias("row"), render_line(layout.schema, empty_list=",").alias("line"))
             .withColumn("fields", split_fields("line")))
    loads = (~F.col("line").rlike("[\r\n]") & line_label(F.lit(kind), F.col("fields")).isNull()
             & F.col("row").eqNullSafe(F.struct(*typed_columns(layout, F.col("fields")))))
    return lines.select(F.col("row")[columns[0]].alias("id"), F.when(loads, F.col("line")).alias("line"))


def write_dump_files(lines: DataFrame, kind: str, folder: str) -> None:
    """Write a column of lines as dump files ``<kind>.<number>.tsv`` in a new folder, one per partition."""
    spark = lines.sparkSession
    lines.write.text(folder, lineSep="\n")
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    parts = sorted(f.getPath().getName() for f in fs.listStatus(path(folder)) if f.getPath().getName().startswith("part-"))
    for number, part in enumerate(parts, 1):
        fs.rename(path(f"{folder}/{part}"), path(f"{folder}/{kind}.{number:07}.tsv"))
