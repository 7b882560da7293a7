"""auditlens: query-log and API-log analytics on Spark.

From an application's query audit log, its API call log and the database's
slow-query log, it ranks the slowest and most-run saved queries, the most
active users, the slowest API calls and the slowest database statements per
day, renders them as linked report sections and pages, and provides the
ingestion, usage, latency and data-quality jobs around those reports.
"""

__version__ = "0.1.0"
