"""Text column expressions: tokenizers, integer checks, CSV fields, formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Word tokens: maximal runs of ASCII letters and the apostrophe.
ASCII_WORD = "[A-Za-z']+"
#: Word tokens: maximal runs of Unicode letters, Unicode numbers, underscore and apostrophe.
UNICODE_WORD = r"[\p{L}\p{N}_']+"

#: A base-10 integer with optional surrounding white space and sign.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def tokens(line: Column, pattern: str = ASCII_WORD) -> Column:
    """Array of the tokens of ``line`` in order of appearance."""
    return F.regexp_extract_all(line, F.lit(pattern), 0)


def strip(text: Column) -> Column:
    """``text`` without white space (tabs and line ends too) at either end."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def long_or_null(text: Column) -> Column:
    """The integer ``text`` spells, or null when it is not one or exceeds 64 bits."""
    trimmed = strip(text)
    return F.when(text.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))


# One CSV field: a quoted field runs to its closing quote (a doubled quote
# stands for one; text after the closing quote up to the next comma is kept;
# an unclosed quote runs to the end of the line), otherwise it is everything
# up to the next comma.  The possessive quantifiers match in a loop, so a
# field's length is not limited by the stack.
_CSV_FIELD = r'("(?:[^"]|"")*+(?:"[^,]*)?|[^,"][^,]*|)'


def csv_prefix_pattern(n_fields: int) -> str:
    """Regex matching a line with at least ``n_fields`` CSV fields, one group per field."""
    return "^" + ",".join([_CSV_FIELD] * n_fields) + r"(?s:,.*)?\z"


def csv_field_value(raw: Column) -> Column:
    """The value of one raw CSV field as matched by :func:`csv_prefix_pattern`."""
    inner = F.regexp_extract(raw, r'^"((?:[^"]|"")*+)', 1)
    after = F.regexp_extract(raw, r'(?s)^"(?:[^"]|"")*+"(.*)\z', 1)
    quoted = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)
    return F.when(raw.startswith('"'), quoted).otherwise(raw)
