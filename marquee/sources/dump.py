"""Raw dump lines: cutting them into fields, validating them and typing them.

A dump file is a headerless, unquoted, tab-separated text file; its lines arrive as
rows ``(line_id, file_name, line_no, line)``. Nothing here reads a file or triggers a
job: every function extends the caller's plan, so Catalyst prunes what a query does
not use and the per-line work stays inside whole-stage codegen.

Files are accepted whole or not at all. Judging a file needs every one of its lines,
so loaders run two passes: a per-file aggregate of line verdicts (one small row per
file) and then the typed rows of accepted files, joined to that verdict table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import (
    file_kind,
    is_strict_float,
    is_strict_int,
    null_marker,
    split_fields,
    split_list,
    strict_float,
    strict_int,
)
from marquee.schemas import LAYOUTS, Layout

LABELS = ("field_count", "missing_required", "bad_number")


def scan_tsv(dump_lines: DataFrame) -> DataFrame:
    """Cut every line into its fields: ``line_id, fields, field_count``.

    No quoting, trailing empty fields dropped, an empty line is one empty field.
    """
    return (dump_lines
            .select("line_id", split_fields("line").alias("fields"))
            .withColumn("field_count", F.size("fields").cast("int")))


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _layout_label(fields: Column, layout: Layout) -> Column:
    """First failing check of one line against one layout, or null when valid."""
    n = F.size(fields)
    missing = F.lit(False)
    bad = F.lit(False)
    for i, f in enumerate(layout.schema.fields):
        raw = _field(fields, i)
        if f.name in layout.required:
            missing = missing | (raw == F.lit("\\N"))
        if f.dataType.simpleString() == "int":
            bad = bad | ((raw != F.lit("\\N")) & ~is_strict_int(raw))
        elif f.dataType.simpleString() == "float":
            bad = bad | ((raw != F.lit("\\N")) & ~is_strict_float(raw))
    return (F.when(n != F.lit(layout.field_count), F.lit("field_count"))
            .when(missing, F.lit("missing_required"))
            .when(bad, F.lit("bad_number")))


def line_label(kind: Column, fields: Column) -> Column:
    """The first check a line fails given its file kind; null for a valid line.

    A file of an unknown kind has no layout to match, so each of its lines fails the
    field count.
    """
    expr = None
    for k, layout in LAYOUTS.items():
        expr = (F.when(kind == F.lit(k), _layout_label(fields, layout)) if expr is None
                else expr.when(kind == F.lit(k), _layout_label(fields, layout)))
    return expr.otherwise(F.lit("field_count"))


def checked_lines(dump_lines: DataFrame) -> DataFrame:
    """Every line with its kind, its fields and its label (null when valid)."""
    fields = split_fields("line")
    return (dump_lines
            .select("line_id", "file_name", "line_no", "line",
                    file_kind("file_name").alias("kind"), fields.alias("fields"))
            .withColumn("label", line_label(F.col("kind"), F.col("fields"))))


def validate_lines(dump_lines: DataFrame) -> DataFrame:
    """One row per invalid line: ``line_id, file_name, line_no, label``."""
    return (checked_lines(dump_lines)
            .where(F.col("label").isNotNull())
            .select("line_id", "file_name", "line_no", "label"))


def dump_file_status(dump_lines: DataFrame) -> DataFrame:
    """Per file: kind, line count, invalid lines, first invalid line and acceptance.

    One small row per file; partial aggregation keeps a file holding a large share
    of all lines from loading one task.
    """
    invalid = F.col("label").isNotNull()
    return (checked_lines(dump_lines)
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count(F.when(invalid, F.lit(1))).alias("invalid_lines"),
                 F.min(F.when(invalid, F.col("line_no"))).cast("int").alias("first_invalid_line_no"))
            .select("file_name", file_kind("file_name").alias("kind"), "line_count", "invalid_lines",
                    "first_invalid_line_no", (F.col("invalid_lines") == 0).alias("accepted")))


def typed_columns(layout: Layout, fields: Column) -> list[Column]:
    """Typed record columns built from a line's fields, by position."""
    out = []
    for i, f in enumerate(layout.schema.fields):
        raw = null_marker(_field(fields, i))
        t = f.dataType.simpleString()
        if t == "int":
            value = strict_int(raw)
        elif t == "float":
            value = strict_float(raw)
        elif t.startswith("array"):
            value = split_list(raw)
        else:
            value = raw
        out.append(value.alias(f.name))
    return out


def typed_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of one kind typed by its layout, with ``file_name`` and ``line_no`` in front.

    Validity is not checked here; callers restrict the lines to accepted files first.
    """
    layout = LAYOUTS[kind]
    fields = split_fields("line")
    return (lines
            .select("file_name", "line_no", fields.alias("_fields"))
            .select("file_name", "line_no", *typed_columns(layout, F.col("_fields"))))
