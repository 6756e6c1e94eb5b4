"""Structured Streaming jobs whose results are independent of arrival order and restarts.

Each ``start_`` function returns the running query and stores its tables and checkpoint in
``out_dir``. Restarting with the same directory resumes from the checkpoint. Functions that take
``(spark, data_dir)`` process all available data, stop, and return the result table.
"""
