"""Parse and format CSV text whose schema varies between files, which fixed-schema readers and writers cannot handle."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
    when,
)

# A field that starts with a quote runs to the closing quote, or to the end of the text if there is none.
# The quantifiers are possessive, so long fields neither backtrack nor grow the stack.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_QUOTED_TEXT}"?+'
_FIELD_IN_FILE = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\r?\n|\z)"
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED})?+[^,]*+)"
_OPEN_QUOTE = rf'\A(?:(?:{_QUOTED})?+[^,]*+,)*+"{_QUOTED_TEXT}\z'


def strip_bom(text: Column) -> Column:
    return regexp_replace(text, r"\A\x{FEFF}", "")


def split_records(text: Column) -> Column:
    """Split a file's contents into records, preserving quoted line breaks and skipping empty lines."""
    return array_remove(regexp_extract_all(strip_bom(text), lit(_RECORD), 1), "")


def has_unclosed_quote(partial_record: Column) -> Column:
    """Return true if the text ends inside a quoted field, meaning the next line break is part of that field."""
    return partial_record.contains('"') & partial_record.rlike(_OPEN_QUOTE)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1
    )
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    quoted_text = regexp_extract(field, rf'\A"({_QUOTED_TEXT})', 1)
    unquoted = concat(
        replace(quoted_text, lit('""'), lit('"')),
        regexp_replace(field, rf"\A{_QUOTED}", ""),
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def join_fields(cells: Column) -> Column:
    """Join an array of strings into a CSV record, quoting where needed and writing nulls as ``NA``."""

    def needs_quotes(text: Column) -> Column:
        return text.rlike('[",\r\n]')

    def quote_if_needed(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(needs_quotes(cell), quoted).otherwise(cell)

    # Most records need no quoting, and one regex match per record is much cheaper than one per cell.
    fields = when(
        needs_quotes(array_join(cells, "")), transform(cells, quote_if_needed)
    ).otherwise(cells)
    return array_join(fields, ",", "NA")


def unpadded(cell: Column) -> Column:
    return btrim(cell, lit(" \t"))


def normalize_cell(cell: Column) -> Column:
    """Trim spaces and tabs from a cell, returning null if the result is empty or ``NA``."""
    return when(~unpadded(cell).isin("", "NA"), unpadded(cell))


def snake_case(name: Column, index: Column) -> Column:
    """Convert a header field to an ASCII snake_case name, using its position if it has no letters or digits."""
    underscored = regexp_replace(name, "(?<=[a-z])(?=[A-Z])|[^A-Za-z0-9]+", "_")
    cleaned = btrim(
        translate(underscored, string.ascii_uppercase, string.ascii_lowercase), lit("_")
    )
    column_name = when(cleaned == "", (index + 1).cast("string")).otherwise(cleaned)
    return regexp_replace(column_name, r"\A(?=[0-9])", "x")


def suffix_duplicate_names(names: Column) -> Column:
    """Append ``_2``, ``_3`` and so on to the later occurrences of each name in an array."""

    def add_suffix(name: Column, index: Column) -> Column:
        occurrence = index + 1 - size(array_remove(F.slice(names, 1, index), name))
        return concat_ws("_", name, when(occurrence > 1, occurrence.cast("string")))

    return transform(names, add_suffix)
