"""Batch jobs.

Each module defines DataFrame transformations that hold the logic, followed by jobs that take ``(spark, data_dir)``
and apply them to the tables in a data directory. ``sql/`` specifies the output of each job.
"""
