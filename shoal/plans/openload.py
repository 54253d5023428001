"""Loading pull files without losing the fields that the event table has no column for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.operators.normalize import normalize
from shoal.plans.daily import LoadReport, daily_load
from shoal.schemas import KEY_COLUMNS, OTHER_FIELDS
from shoal.sources.pulls import checked_files, exploded, misnamed, quarantined, select_window
from shoal.sources.store import EventStore, materialize


def load_open_records(store: EventStore, files: DataFrame, start, end, runtime, work: str) -> LoadReport:
    """Load the pull files of ``[start, end)``, each event with all fields of its record.

    The event columns are those of any daily load.  Every other field goes into the event's ``other_fields``
    under its own name, so new fields need no change of the table.  An event that is loaded again takes the
    fields of its new record.  Unreadable and misnamed files are listed in ``work/quarantine`` and rejected
    records in ``work/load/rejects``, both with a reason.  Running the job again changes nothing.
    """
    checked = materialize(checked_files(select_window(files, start, end)).unionByName(misnamed(files)), f"{work}/files")
    materialize(quarantined(checked), f"{work}/quarantine")
    return daily_load(store, normalize(exploded(checked), keep_others=True), runtime, f"{work}/load")


def stored_fields(events: DataFrame) -> DataFrame:
    """One row per stored event and other field: ``distinct_id, event_time, field_name, field_value``."""
    return events.select(*KEY_COLUMNS, F.explode(OTHER_FIELDS).alias("field_name", "field_value"))
