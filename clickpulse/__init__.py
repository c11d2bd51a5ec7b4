"""clickpulse: e-commerce clickstream analytics on Apache Spark.

The package turns a stream of shop events (page views, product views, cart
adds, purchases) into three continuously maintained rollups -- active users
per minute, per-product totals and per-session summaries -- and answers the
dashboard reports that read them.  Everything is expressed with the
DataFrame API so that Catalyst plans it and the same code runs in batch and
in Structured Streaming.

Layout:

* ``functions``  column expressions (time handling, lenient number parsing,
  event-type predicates, report formatting)
* ``sources``    reading the tables, decoding the JSON event log and the
  output-topic records, encoding JSON, versioned table storage
* ``operators``  DataFrame -> DataFrame building blocks (rollups, latest
  versions, arrival-order running totals, lateness, audits, reports)
* ``plans``      whole batch jobs over a folder of tables
* ``streaming``  Structured Streaming jobs with checkpoints

``python -m clickpulse list`` names every job that runs over a folder of
tables, and ``python -m clickpulse <job> <folder>`` runs one.
"""

__all__ = ["session", "schemas"]
