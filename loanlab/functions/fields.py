"""Expressions for parsing delimited lines into arrays of fields.

With column pruning, Spark's CSV reader silently pads or truncates lines with the wrong field count. Splitting lines
here preserves the actual field count and the raw text for quarantine.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a field and its trailing comma. Possessive quantifiers keep matching linear and avoid stack overflow.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_CSV_FIELD = rf"({_QUOTED}|[^,]*+),"


def _separator_count(line: Column, separator: str) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(separator)))


def _raw_csv_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD), 1)


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.rlike(rf"\A{_QUOTED}\z"), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def pipe_fields(line: Column) -> Column:
    """Split a pipe-delimited line into fields. Quoting is not supported."""
    return F.split(line, r"\|")


def pipe_width(line: Column) -> Column:
    """Return the number of :func:`pipe_fields` without building the array."""
    return _separator_count(line, "|") + 1


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Quotes that do not enclose a whole field are treated as literals."""
    return F.when(
        line.contains('"'), F.transform(_raw_csv_fields(line), _unquote)
    ).otherwise(F.split(line, ","))


def csv_width(line: Column) -> Column:
    """Return the number of :func:`csv_fields`."""
    return F.when(line.contains('"'), F.size(_raw_csv_fields(line))).otherwise(
        _separator_count(line, ",") + 1
    )


def field_at(fields: Column, index: Column | int) -> Column:
    """Return the field at a 0-based index, or null if it is empty or out of bounds."""
    return F.nullif(F.get(fields, index), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether a field is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns), F.lit(True))
