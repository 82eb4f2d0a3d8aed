"""Typed schemas of the four catalogue record layouts and of the raw dump lines.

Columns are bound to dump fields by position, so the order of each StructType is
also the field order of its dump file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
FLOAT = T.FloatType()
STR_LIST = T.ArrayType(T.StringType(), containsNull=True)

TITLE_BASICS = T.StructType([
    T.StructField("tconst", STR, False),
    T.StructField("titleType", STR, True),
    T.StructField("primaryTitle", STR, True),
    T.StructField("originalTitle", STR, True),
    T.StructField("isAdult", INT, False),
    T.StructField("startYear", INT, True),
    T.StructField("endYear", INT, True),
    T.StructField("runtimeMinutes", INT, True),
    T.StructField("genres", STR_LIST, True),
])

TITLE_RATINGS = T.StructType([
    T.StructField("tconst", STR, False),
    T.StructField("averageRating", FLOAT, False),
    T.StructField("numVotes", INT, False),
])

TITLE_CREW = T.StructType([
    T.StructField("tconst", STR, False),
    T.StructField("directors", STR_LIST, True),
    T.StructField("writers", STR_LIST, True),
])

NAME_BASICS = T.StructType([
    T.StructField("nconst", STR, False),
    T.StructField("primaryName", STR, True),
    T.StructField("birthYear", INT, True),
    T.StructField("deathYear", INT, True),
    T.StructField("primaryProfession", STR_LIST, True),
    T.StructField("knownForTitles", STR_LIST, True),
])

DUMP_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", STR, False),
    T.StructField("line_no", INT, False),
    T.StructField("line", STR, False),
])


@dataclass(frozen=True)
class Layout:
    """How one dump kind maps its tab-separated fields onto a typed schema."""

    kind: str
    table: str
    schema: T.StructType
    required: tuple[str, ...]

    @property
    def field_count(self) -> int:
        return len(self.schema.fields)

    def columns_of(self, data_type: T.DataType) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields if f.dataType == data_type)


# The four dump kinds: file-name prefix, typed table name, schema, required fields.
LAYOUTS: dict[str, Layout] = {
    "title.basics": Layout("title.basics", "title_basics", TITLE_BASICS, ("tconst", "isAdult")),
    "title.ratings": Layout("title.ratings", "title_ratings", TITLE_RATINGS,
                            ("tconst", "averageRating", "numVotes")),
    "title.crew": Layout("title.crew", "title_crew", TITLE_CREW, ("tconst",)),
    "name.basics": Layout("name.basics", "name_basics", NAME_BASICS, ("nconst",)),
}

TABLE_SCHEMAS: dict[str, T.StructType] = {lay.table: lay.schema for lay in LAYOUTS.values()}
