"""logloom: daily web access-log analytics as Spark DataFrame jobs.

Raw access-log lines become geolocated, day-partitioned hits; from the hits
the library derives sessions, user days, traffic and session metrics, top
pages, new and lost users, signup conversion, per-profile hourly activity,
like streaks, counter-store maintenance and date-range reports.

Layout:
  functions/  column expressions (log-line grammar, IPv4, pages, dates)
  sources/    readers and writers (tables, raw log files, the day store)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs taking (spark, data_dir)
  streaming/  Structured Streaming versions of the ingest and live counts
"""

__version__ = "0.1.0"
