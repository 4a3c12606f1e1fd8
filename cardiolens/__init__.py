"""Cardiology exam analytics on Spark.

Loads clinic feeds and staged exam files into a patients table, derives the
dashboard's bands and risk tiers, and computes prevalence reports, extracts,
filtered dashboard datasets and scenario analyses as DataFrame operations.
"""

__version__ = "0.1.0"
