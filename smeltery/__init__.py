"""Spark jobs that transform raw files and events into bronze, silver and gold tables.

``functions``  column expressions: change detection hashes, strict parsing, UTC date arithmetic
``operators``  DataFrame transformations: merges, change feeds, rules, skew-safe windows
``sources``    files, topics and Parquet tables with atomic commits
``plans``      batch jobs and reports, one package per domain
``streaming``  Structured Streaming jobs
"""

import sys

from pyspark import cloudpickle

# Pickle the library's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
