"""tifo: venue and club analytics on Spark.

Econometrics, forecasting, predictive models and pricing, stock and staffing
decisions for many venues, series and scenarios at once, written as Spark
DataFrame jobs.

Layout:
    sources/    readers, feed parsers, ingest and export jobs, model bundles
    functions/  Column -> Column helpers (hashing, names, bands, calendar)
    operators/  reusable DataFrame operators (versions, windows, splits, OLS)
    plans/      the named jobs, each a function of (spark, tables_root)
    streaming/  Structured Streaming jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
