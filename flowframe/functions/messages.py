"""Decoding topic message payloads and splitting delimited lines.

Producers in this domain send one CSV line per message, usually wrapped as the
text of a Python bytes list (``[b'...\\r\\n']`` with literal backslashes),
sometimes plain with a real CRLF.  These helpers undo that wrapping and split
the line into fields with the usual CSV quoting rules, all as Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field preceded by its separator: a double-quoted field (quotes
# doubled inside) or an unquoted run without commas.  A comma is prepended to
# the line so that every field, including a leading or trailing empty one,
# is matched exactly once.  The repetitions give nothing back, so a field of any
# length needs no stack.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'
# The same for regular expression engines that never backtrack, as SQL statements of these jobs need it.
CSV_FIELD_PATTERN_SQL = r',("(?:[^"]|"")*"|[^,]*)'


def decode_utf8(value: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def unwrap_line(text: Column) -> Column:
    """Remove one leading ``[b'`` and one trailing ``\\r\\n']`` (literal
    backslashes) when present, then any trailing CR/LF characters."""
    t = F.regexp_replace(text, r"^\[b'", "")
    t = F.regexp_replace(t, r"\\r\\n'\]\z", "")
    return F.regexp_replace(t, r"[\r\n]+\z", "")


def csv_fields(line: Column) -> Column:
    """A CSV line as ``array<string>``: separators inside double quotes are
    kept, surrounding quotes removed and doubled quotes undone; empty fields
    stay empty strings.  The array size is the number of fields."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), F.lit(1))
    return F.transform(raw, lambda f: F.when(
        F.startswith(f, F.lit('"')) & F.endswith(f, F.lit('"')) & (F.length(f) >= 2),
        F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))


def message_line(value: Column) -> Column:
    """Decoded, unwrapped text line of a message value."""
    return unwrap_line(decode_utf8(value))


# A whole number made of ASCII digits, with an optional sign.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# A plain decimal number: digits with an optional fraction and exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def whole_number(text: Column, type_name: str = "bigint") -> Column:
    """Integer value of a whole-number text; null when not one or too large."""
    return F.when(F.regexp_like(text, F.lit(WHOLE_NUMBER)), text.try_cast(type_name))


def finite_number(text: Column) -> Column:
    """Double value of a plain decimal number text; null for anything else."""
    v = F.when(F.regexp_like(text, F.lit(DECIMAL_NUMBER)), text.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
