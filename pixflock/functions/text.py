"""Column expressions for parsing CSV, sweep JSON and paths stored in string columns.

Every exported file has its own header, so ``from_csv`` with its fixed schema does not apply, and
``from_json`` accepts quoted numbers and trailing text. The patterns use possessive quantifiers, which
keeps them linear in time and constant in stack depth on inputs of any length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    forall,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
CSV_RECORD = rf"(?=[^\r\n]){_CSV_FIELD}(?:,{_CSV_FIELD})*+"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'

_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER = r"\A[+-]?[0-9]++\z"

_SPACE = r"[ \t\r\n]*+"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SWEEP_ENTRY = rf'"([1-9][0-9]{{0,8}})"{_SPACE}:{_SPACE}(null|{_JSON_NUMBER}){_SPACE}'
_SWEEP = rf"\A{_SPACE}\{{{_SPACE}(?:{_SWEEP_ENTRY}(?:,{_SPACE}{_SWEEP_ENTRY})*+)?\}}{_SPACE}\z"
_ESCAPED_KEY_DIGIT = r'\\u003([0-9])(?=[0-9u\\]*+")'


def parse_csv_header(content: Column) -> Column:
    """Return the column names from the CSV header, or an empty array if there is no header line."""
    line = regexp_extract(content, CSV_RECORD, 0)
    return when(line != "", _split_csv_fields(line)).otherwise(array())


def split_csv_records(content: Column) -> Column:
    """Split CSV text into raw records, including the header. Skips empty lines and preserves quoted line breaks."""
    return regexp_extract_all(content, lit(CSV_RECORD), 0)


def csv_records(content: Column, skipped_lines: Column | int = 1) -> Column:
    """Parse CSV records into arrays of fields, skipping the first ``skipped_lines`` (by default, the header)."""
    return transform(
        F.filter(split_csv_records(content), lambda _, index: index >= skipped_lines),
        _split_csv_fields,
    )


def parse_finite_double(text: Column) -> Column:
    """Parse a string as a double, returning null unless it is a finite decimal number."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(value) < math.inf), value)


def parse_int(text: Column) -> Column:
    """Parse a string as a 32-bit integer, returning null if it is invalid or out of range."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def sweep_points(content: Column) -> Column:
    """Parse a JSON object mapping cluster count to score into ``(k, silhouette)`` structs, preserving order.

    Returns null unless the entire input is such an object and every value is a finite number or null.
    """
    text = regexp_replace(content, _ESCAPED_KEY_DIGIT, "$1")
    keys, values = (
        regexp_extract_all(text, lit(_SWEEP_ENTRY), group) for group in (1, 2)
    )
    all_values_valid = forall(
        values, lambda value: (value == "null") | parse_finite_double(value).isNotNull()
    )
    points = zip_with(
        keys,
        values,
        lambda k, value: struct(
            k.cast("int").alias("k"), parse_finite_double(value).alias("silhouette")
        ),
    )
    return when(text.rlike(_SWEEP) & all_values_valid, points)


def tidy_path(path: Column) -> Column:
    """Normalise a POSIX path by removing repeated or trailing slashes, ``.`` and ``name/..``.

    Returns null for a null or empty path.
    """
    is_absolute = path.startswith("/")

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment.isin("", "."), acc)
            .when(
                (segment == "..") & (try_element_at(acc, lit(-1)) != ".."),
                F.slice(acc, 1, size(acc) - 1),
            )
            .when((segment == "..") & is_absolute, acc)
            .otherwise(array_append(acc, segment))
        )

    def join_segments(segments: Column) -> Column:
        joined = array_join(segments, "/")
        return (
            when(is_absolute, concat(lit("/"), joined))
            .when(size(segments) == 0, ".")
            .otherwise(joined)
        )

    normalised = aggregate(
        split(path, "/"), array().cast("array<string>"), apply_segment, join_segments
    )
    return when(path.rlike(r"//|/\z|(?:\A|/)\.\.?(?:/|\z)"), normalised).when(
        path != "", path
    )


def _split_csv_fields(line: Column) -> Column:
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_CSV_FIELD})"), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
