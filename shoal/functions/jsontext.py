"""Strict JSON checks built from Spark's JSON reader.

Spark's reader stops at the end of the first value and ignores what follows,
so a body is wrapped as ``[<body>,<sentinel>]``: the body is one complete JSON
value with nothing but white space after it exactly when the wrapped text
parses as a two-element array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reader options that refuse everything outside RFC 8259.
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

RECORDS_TYPE = "array<array<map<string,string>>>"


def wrapped_values(text: Column) -> Column:
    """``[<text>,0]`` read as an array of JSON texts."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", STRICT_OPTIONS)


def is_strict_json(text: Column) -> Column:
    """True when the text is exactly one JSON value, allowing outer white space."""
    return F.coalesce(F.size(wrapped_values(text)) == 2, F.lit(False))


def object_array(text: Column) -> Column:
    """The text read as an array of JSON objects, each a string map in key order.

    NULL unless the text is strict JSON holding an array whose elements are all
    objects.  Values that are numbers, arrays or objects come back as JSON text,
    JSON null as NULL.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(",[]]")), RECORDS_TYPE, STRICT_OPTIONS)
    well_formed = (F.size(parsed) == 2) & (F.size(parsed[1]) == 0)
    records = parsed[0]
    all_objects = F.forall(records, lambda r: r.isNotNull())
    return F.when(well_formed & all_objects, records)
