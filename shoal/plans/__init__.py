"""Jobs that chain operators and stored tables: ingest, daily load, schedules."""
