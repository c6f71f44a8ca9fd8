"""Runnable jobs: operators bound to stored tables.

Functions named after a report take ``(spark, tables_dir)``, where
``tables_dir`` is a folder holding the log as ``listen_events.parquet``
(and, where used, ``late_listen_events.parquet`` and
``score_requests.parquet``), and return the report as a DataFrame. Jobs
that store tables or models keep them below the session's checkpoint
folder (see :mod:`churnwise.sources.storage`).
"""
