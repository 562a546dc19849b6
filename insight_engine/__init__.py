"""insight_engine: business analytics on Spark DataFrames.

Subpackages:

- ``functions``  column expressions (rounding, exact sums, shares, correlation, text parsing)
- ``operators``  reusable DataFrame operators (ranking, quantile buckets, cohorts, RFM,
  profiling, reshaping, machine learning)
- ``sources``    declared schemas, table reading, CSV ingestion and the Parquet warehouse
- ``plans``      the domain analyses (dining, catalog, supply, players, commerce, profiles)
- ``streaming``  Structured Streaming jobs that keep tables and figures current
"""
