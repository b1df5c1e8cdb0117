"""ledgerlens: retail order analytics on Spark.

Turns raw order lines, a returns log and a manager roster into sales
overviews, recency/frequency/monetary (RFM) customer scores and tiers,
statistical comparisons between tiers, cohort, discount and product
reports. Every report is a lazy DataFrame-to-DataFrame function so that
Catalyst plans the whole job and the work runs on the cluster.

Sub-packages:

- ``sources``: declared schemas, readers and the ingest jobs.
- ``functions``: column expressions shared by the reports (rounding,
  shares, grades, tiers) and small numeric helpers used inside tasks.
- ``operators``: the reports themselves, grouped by subject.
- ``plans``: runnable jobs of ``(spark, data_dir)`` and the batch
  pipelines that write tables.
- ``streaming``: Structured Streaming jobs over landing folders.
"""

__version__ = "0.1.0"
