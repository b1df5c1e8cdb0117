"""Runnable jobs: functions of ``(spark, data_dir)`` that read the raw
tables of ``data_dir`` and return a report, plus batch pipelines that write
tables below the session's shared folder."""
