"""Structured Streaming jobs.

Each job takes a stream and returns a ``DataStreamWriter``. Start it with any trigger, or use
``runner.catch_up`` to process the available data and stop. Jobs never drop late data, and they
produce the same tables regardless of micro-batch boundaries or restarts.

Each job has a companion query that takes ``(spark, data_dir)`` and replays a stored table through
the job in several deliveries, stopping and restarting it after each.
"""
