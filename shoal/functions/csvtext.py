"""Rows and fields of CSV text in which every field is double-quoted.

The hourly exports quote every field and double any quote inside one, so a
field is ``"(?:[^"]|"")*"`` and a row is such fields joined by commas.  Matching
rows and then fields left to right splits the text correctly even when a value
holds commas, quotes or line breaks.  Possessive quantifiers keep the regex
engine from backtracking over long values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'"(?:[^"]++|"")*+"'
_ROW = r"(?:" + _FIELD + r",)*+" + _FIELD
ROW_PATTERN = r"(" + _ROW + r"(?=[\r\n]|$)|[^\r\n]++)"
FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'


def csv_rows(text: Column) -> Column:
    """The text's rows, each still quoted, in order (header first).

    Text that is not a fully quoted row is kept line by line, so that a damaged
    or cut-off row is seen and can be set aside; see :func:`is_quoted_row`.
    """
    return F.regexp_extract_all(text, F.lit(ROW_PATTERN), 1)


def is_quoted_row(row: Column) -> Column:
    """Whether every field of the row is double-quoted."""
    return row.rlike(r"\A" + _ROW + r"\z")


def csv_fields(row: Column) -> Column:
    """The unquoted values of one row, with doubled quotes made single."""
    return F.transform(
        F.regexp_extract_all(row, F.lit(FIELD_PATTERN), 1),
        lambda v: F.replace(v, F.lit('""'), F.lit('"')),
    )
