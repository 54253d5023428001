"""User ids: the first digits of a device id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ids are cut to this many leading digits, so devices sharing them are one user.
DEFAULT_ID_DIGITS = 4


def device_digits(raw: Column) -> Column:
    """Every ASCII digit of the raw id text, in order ('' when there is none)."""
    return F.regexp_replace(raw, "[^0-9]", "")


def user_id(raw: Column, id_digits: int | None = DEFAULT_ID_DIGITS) -> Column:
    """The user id as bigint: ASCII digits only, then the first ``id_digits``.

    NULL when no digit remains.  ``id_digits=None`` keeps every digit.
    """
    digits = device_digits(raw)
    if id_digits is not None:
        digits = F.substring(digits, 1, id_digits)
    return F.when(F.length(digits) > 0, digits.try_cast("bigint"))
