"""marketframe: daily market price bars as Spark DataFrame jobs.

The package turns landed provider rows into normalised daily bars, derives
technical indicators per ticker, refreshes audited fact and dimension tables
and answers portfolio, ranking and cross-market questions.  Every operator is
a plain function over DataFrames built from Spark's own operators, so Catalyst
plans the work and it scales with the number of instruments.

Layout:
    functions/  column expressions (exact rounding, indicator labels)
    sources/    declared-schema readers, exports and the provider fan-out
    operators/  bars, indicators, quality checks and feed history
    plans/      warehouse load, daily refresh, upsert, reports, dashboard
    streaming/  Structured Streaming jobs over the landed feed
    jobs        one entry point per job, taking (spark, source folder)
"""

__version__ = "0.1.0"
