"""The jobs.  Each public job is a function of (spark, source_dir, ...) returning a DataFrame."""
