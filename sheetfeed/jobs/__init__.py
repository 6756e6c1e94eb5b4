"""Batch jobs that write output: feed runs, conversions, imports, exports and deliveries.

Functions that take ``(spark, data_dir)`` run a job on the tables in a data directory and return
its output. They write to ``out_dir``, or to a new directory under ``spark.checkpoint.dir``.
"""
