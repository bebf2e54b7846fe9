"""SQL expression builders for parsing CSV content in a string column.

``from_csv`` requires a single schema for all rows, but each input file has its own header.
"""

from __future__ import annotations

_QUOTED = r'"(?:[^"]++|"")*+"'
_DECIMAL = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def split_lines(text: str) -> str:
    """Split text on LF or CRLF and drop empty lines."""
    return f"array_remove(split(replace({text}, '\\r\\n', '\\n'), '\\n'), '')"


def split_fields(line: str) -> str:
    """Split a line into fields, preserving quotes. Lines without quotes use a faster split."""
    fields = f"regexp_extract_all(concat({line}, ','), r'({_QUOTED}|[^,]*+),', 1)"
    return f"""IF(contains({line}, '"'), {fields}, split({line}, ','))"""


def unquote(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    is_quoted = f"""startswith({field}, '"') AND {field} RLIKE r'\\A{_QUOTED}\\z'"""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"IF({is_quoted}, {unquoted}, {field})"


def parse_day(field: str) -> str:
    """Parse a yyyy-MM-dd date with an optional HH:mm:ss time, or return null if invalid."""
    return f"try_cast({_extract_full_match(field, _DATE, f'(?: {_TIME})?')} AS DATE)"


def parse_number(field: str) -> str:
    """Parse a decimal number with optional sign, exponent and padding, or return null if invalid.

    A plain cast would also accept ``NaN``, ``1d`` or ``0x1p3``.
    """
    return f"try_cast({_extract_full_match(field, _DECIMAL)} AS DOUBLE)"


def finite_or_null(number: str) -> str:
    """Return the number, or null if it is not finite, as when it overflowed a double."""
    return f"IF(abs({number}) < double('inf'), {number}, NULL)"


def _extract_full_match(field: str, pattern: str, ignored_suffix: str = "") -> str:
    """Extract ``pattern`` if it matches the entire, optionally quoted field; otherwise null.

    Null is used instead of an empty string because each failed ``try_cast`` throws internally.
    """
    anchored_pattern = f"""r'\\A("?)({pattern}){ignored_suffix}\\1\\z'"""
    return f"nullif(regexp_extract({field}, {anchored_pattern}, 2), '')"
