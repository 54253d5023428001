"""Element lists written by an older loader as Python list text.

The old loader stored ``elements`` with Python's own quoting
(``[{'tag_name': 'li'}]``), which is not JSON.  Rows already holding JSON are
found with Spark's strict JSON reader; only the remaining rows reach a small
vectorised helper that reads the Python literal and writes it as JSON.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions.jsontext import is_strict_json


def python_literal_to_json():
    """A pandas UDF giving JSON text of Python list/dict literals (NULL otherwise).

    Built on call so the function ships to Python workers by value.
    """

    def convert(texts: pd.Series) -> pd.Series:
        import ast
        import json

        def one(text):
            if text is None:
                return None
            try:
                value = ast.literal_eval(text)
            except (ValueError, SyntaxError, MemoryError, RecursionError):
                return None
            if not isinstance(value, (list, dict)):
                return None
            try:
                return json.dumps(value, ensure_ascii=False)
            except (TypeError, ValueError):
                return None

        return texts.map(one)

    return F.pandas_udf(convert, "string")


def repair_python_lists(events: DataFrame) -> DataFrame:
    """``(distinct_id, event_time, elements)`` for rows whose ``elements`` is a
    Python literal rather than JSON, with ``elements`` rewritten as JSON."""
    suspects = events.where(F.col("elements").isNotNull() & ~is_strict_json(F.col("elements")))
    fixed = suspects.select("distinct_id", "event_time", python_literal_to_json()(F.col("elements")).alias("elements"))
    # NULLs are dropped by a generator: a filter would be pushed down and run the helper twice.
    repaired = F.filter(F.array("elements"), lambda text: text.isNotNull())
    return fixed.select("distinct_id", "event_time", F.explode(repaired).alias("elements"))
