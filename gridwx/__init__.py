"""gridwx: daily electricity and weather analytics on Spark.

Raw grid and weather feeds become typed, deduplicated silver tables, kept current by
incremental upserts; a star schema is rebuilt from silver, guarded by data-quality rules,
and the dashboard analytics (degree days, renewable share, peaks, rolling means,
top-N mixes, smoothed temperature response) are DataFrame operators that work on one
national series or on many areas at once.
"""
