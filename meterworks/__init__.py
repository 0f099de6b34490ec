"""meterworks: usage-metering analytics on Spark.

Batch and streaming jobs over a raw usage feed (``meter_events``), an account
snapshot with its change feed, a price list and an outage log, plus the
classic order/line-item star schema.  Every job is a plain function that
builds a Spark DataFrame plan; Catalyst and AQE choose the physical strategy.

Layout:

* ``sources``   - declared table schemas, readers and writers
* ``functions`` - column expressions (normalisation, money, JSON, masking)
* ``operators`` - reusable DataFrame operators Spark lacks natively
  (first delivery, as-of join, band counts, interval overlaps,
  connected components, tree walks, skew-safe running aggregates)
* ``plans``     - the queries themselves, one function per query
* ``streaming`` - Structured Streaming jobs with checkpointed sinks
"""

__version__ = "0.1.0"
