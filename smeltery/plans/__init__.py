"""Batch jobs and reports, with one package per domain.

A job takes DataFrames and target paths. Each job has a companion query that takes
``(spark, data_dir)``, runs the job on a directory of input tables with its targets in a temporary
directory, and returns the result. Each package's ``sql`` module holds reference SQL for those queries.
"""

from datetime import datetime, timezone

# Jobs never read the system clock. Queries that run a job once pass this fixed run time.
RUN_TIME = datetime(2026, 7, 2, tzinfo=timezone.utc)
