"""cartwheel: retail customer and order analytics on Apache Spark.

The package turns a shop's customer, product, order and order-line tables into
cleaned Silver views, Gold marts, data-quality reports and the usual retail
analyses (RFM segments, lifetime value, cohorts, churn, market baskets, revenue
KPIs). Every operator is a function from DataFrames to a DataFrame, so Catalyst
plans the work and it runs distributed on any cluster size.

Layout:

* ``functions``  column expressions and helpers shared by operators
  (exact money arithmetic, dates, distributed ranking, feed parsing).
* ``sources``    table readers, raw-extract typing, JSON export.
* ``operators``  the analyses, marts, reports and checks.
* ``plans``      jobs that read stored tables and run an operator, plus the
  loading and refresh workflows that write tables.
* ``streaming``  Structured Streaming ingestion of raw order extracts.
"""

DEFAULT_AS_OF = "2026-01-01"
