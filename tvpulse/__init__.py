"""tvpulse: audience analytics for a video service, written as Spark DataFrame jobs.

The package turns set-top-box viewing logs and app search logs into contract
viewing profiles, search-interest trends and warehouse marts. Every operator is
a function from DataFrame(s) to DataFrame; jobs in :mod:`tvpulse.plans` wire the
operators to tables stored as ``<root>/<table>.parquet``.
"""

__version__ = "0.1.0"
