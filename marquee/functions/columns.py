"""Column expressions shared by the loaders and the analyses.

All of them are Catalyst expressions, so they run inside whole-stage codegen and
never move a row into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "\\N"

# Java's String.trim removes every character up to U+0020; numbers in the dump may
# carry such padding around a rating.
_PAD = r"[\x00-\x20]*"
_INT_TEXT = r"\A[+-]?[0-9]+\z"
_FLOAT_TEXT = r"\A" + _PAD + r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?" + _PAD + r"\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_marker(c: Column | str) -> Column:
    """A field that is exactly the null marker becomes null; any other text stays."""
    c = _col(c)
    return F.when(c == F.lit(NULL_MARKER), F.lit(None).cast("string")).otherwise(c)


def is_strict_int(c: Column | str) -> Column:
    """True when the text is an optional sign and ASCII digits within 32-bit range."""
    c = _col(c)
    return c.rlike(_INT_TEXT) & c.try_cast("int").isNotNull()


def strict_int(c: Column | str) -> Column:
    """Text to a 32-bit integer: no spaces, no decimals; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("int"))


def _float_body(c: Column) -> Column:
    trimmed = F.regexp_replace(c, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
    return F.regexp_replace(trimmed, "[fFdD]\\z", "")


def is_strict_float(c: Column | str) -> Column:
    """True when the text is a decimal number, optionally padded and suffixed."""
    c = _col(c)
    return c.rlike(_FLOAT_TEXT) & _float_body(c).try_cast("float").isNotNull()


def strict_float(c: Column | str) -> Column:
    """Decimal text to the nearest 32-bit float; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(_FLOAT_TEXT), _float_body(c).try_cast("float"))


def split_keep_leading(c: Column | str, sep: str) -> Column:
    """Split text on a one-character separator, dropping trailing empty items.

    The same rule as Java's String.split: a text of separators only gives an empty
    list, the empty text gives one empty item, and leading empty items stay.
    """
    c = _col(c)
    only_seps = c.rlike(r"\A" + sep + r"+\z")
    stripped = F.regexp_replace(c, sep + r"+\z", "")
    return F.when(only_seps, F.array().cast("array<string>")).otherwise(F.split(stripped, sep, -1))


def split_list(c: Column | str) -> Column:
    """A comma-separated list field to an array; null stays null."""
    return split_keep_leading(c, ",")


def split_fields(c: Column | str) -> Column:
    """A dump line to its tab-separated fields, trailing empty fields dropped."""
    return split_keep_leading(c, "\t")


def or_empty(c: Column | str) -> Column:
    """Null text becomes ''."""
    return F.coalesce(_col(c), F.lit(""))


def or_empty_list(c: Column | str) -> Column:
    """A null list becomes the empty list."""
    return F.coalesce(_col(c), F.array().cast("array<string>"))


def decade_index(year: Column | str, base_year: int = 1900) -> Column:
    """Decades since base_year, the division truncated toward zero as integer division does."""
    return ((_col(year) - F.lit(int(base_year))) / F.lit(10)).cast("int")


def decade_start(year: Column | str) -> Column:
    """The year rounded down to a multiple of ten (1994 gives 1990)."""
    y = _col(year)
    return (F.floor(y / F.lit(10)) * F.lit(10)).cast("int")


def merge_lists(a: Column | str, b: Column | str) -> Column:
    """Concatenate two nullable lists, dropping repeats and keeping first-seen order."""
    return F.array_distinct(F.concat(or_empty_list(a), or_empty_list(b)))


def _f32(c: Column) -> Column:
    # Multiplying by a float literal keeps the value a float: a bare cast chain
    # long -> float -> double would be simplified to long -> double.
    return c.cast("float") * F.lit(1).cast("float")


def mean32(total: Column | str, count: Column | str) -> Column:
    """32-bit float mean: float(total) / float(count), rounded to a float.

    Division of two floats carried out in double and rounded once to float gives
    the correctly rounded float quotient, as a float division would.
    """
    return (_f32(_col(total)) / _f32(_col(count))).cast("float")


def render_value(c: Column | str, data_type: str, empty_list: str = "") -> Column:
    """Render one typed value as dump text: null as the marker, lists joined by commas."""
    c = _col(c)
    if data_type.startswith("array"):
        text = F.when(F.size(c) == 0, F.lit(empty_list)).otherwise(F.array_join(c, ",", NULL_MARKER))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_MARKER))


def render_line(df_schema, columns: list[str] | None = None, empty_list: str = "") -> Column:
    """Render the given columns of a row as one tab-separated dump line."""
    fields = [f for f in df_schema.fields if columns is None or f.name in columns]
    return F.concat_ws("\t", *[render_value(f.name, f.dataType.simpleString(), empty_list) for f in fields])


def file_number(file_name: Column | str) -> Column:
    """The number inside a dump file name such as title.ratings.0000012.tsv."""
    return F.regexp_extract(_col(file_name), r"\.([0-9]+)\.tsv\z", 1).try_cast("long")


def file_kind(file_name: Column | str) -> Column:
    """The kind of a dump file: its name up to the dot before its number."""
    return F.regexp_extract(_col(file_name), r"\A(.*)\.[0-9]+\.tsv\z", 1)

