"""Ready-made jobs over a folder of landed Parquet tables.

Each ``*_job(spark, data_dir)`` reads ``<data_dir>/<table>.parquet`` and
returns a DataFrame; jobs that maintain tables write them under a fresh
workspace in the session's shared checkpoint folder and return them as read
back.  ``python -m farebox --list`` prints them all.
"""
