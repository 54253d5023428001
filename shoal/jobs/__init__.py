"""Named jobs: each takes ``(spark, data_dir, **parameters)`` and returns a DataFrame.

``data_dir`` is a folder of input tables (``pull_files``, ``hourly_csv``,
``event_history``, ``load_runs``, one Parquet file each).  Parameter defaults
are the worked examples given in each job's docstring.  Jobs that maintain
tables write them under a fresh folder of :func:`shoal.session.work_dir`.
"""
