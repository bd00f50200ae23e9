"""Hotel search-to-booking funnel analytics on Apache Spark.

The package turns raw search and booking logs plus city and hotel dimensions
into user profiles, per-session features, a booking-propensity model and a set
of reports, data-quality checks and streaming jobs. Every job is composed of
DataFrame operations so Catalyst plans it and the cluster runs it.

Layout:
    functions/  Column expressions (keys, parsing, buckets, seeded draws)
    operators/  reusable DataFrame operators (dedupe, roll-ups, joins, ...)
    sources/    readers and writers for CSV files and uploaded text lines
    plans/      end-to-end jobs built from the operators
    streaming/  Structured Streaming versions of the ingest and roll-ups
"""

__version__ = "0.1.0"
