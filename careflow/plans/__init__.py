"""Batch jobs.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables also
take ``base``, the lake's root directory, and jobs that cover a single state take ``scope``. The
DataFrame transformations a job uses are defined alongside it.
"""
