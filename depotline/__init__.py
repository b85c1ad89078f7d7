"""Batch and streaming jobs over order and delivery data, written as Spark DataFrame plans.

Order lines land as files (bronze), are cleaned into one row per line (silver),
and feed three aggregate marts plus the reports, audits and analyses built on
them. Every step is a ``DataFrame -> DataFrame`` function or a job that reads
and writes tables at paths its caller passes in.
"""

__version__ = "0.1.0"
