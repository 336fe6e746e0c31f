"""orderlens: retail order analytics on Apache Spark.

Order lines go in; typed feature tables, profiles, model evaluations,
forecasts and customer segments come out.  Every job is a Spark DataFrame
plan (Spark SQL, Spark ML, Structured Streaming) so that it runs the same on
a laptop and on a large cluster.

Layout:
    sources/    readers with declared schemas, the cleaning rules, sinks
    functions/  reusable column expressions and exact statistics
    operators/  DataFrame -> DataFrame building blocks (features, metrics,
                forecasting, clustering, ...)
    plans/      whole jobs and the directory-level entry points
    streaming/  Structured Streaming versions of the ingest and scoring jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
