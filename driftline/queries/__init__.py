"""Predefined queries over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a full job publish to a new scratch directory under ``spark.checkpoint.dir``. To keep a job's
outputs, call it from ``driftline.plans`` or ``driftline.streaming``, or use the CLI.
"""
