"""areapulse: area-level labour-market vulnerability analytics on Spark.

The library turns public-style census, survey, labour-force, block-level job
and outline tables into a municipality index: cleaned area keys, monthly and
annual labour series, an employment-volatility score, commuter-flow summaries,
a 24-column demographic table and the most/least affected area lists.

Layout:
  sources/    declared schemas, readers, workspace (write-once tables), sinks
  functions/  column expressions with explicit missing-value rules
  operators/  DataFrame operators: null-safe joins, guarded aggregates, ranks
  plans/      the jobs, each a function of (spark, source_dir)
  streaming/  incremental versions of the flow and series aggregations
"""

__version__ = "0.1.0"
