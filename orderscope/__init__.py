"""orderscope: marketplace analytics as composable Spark DataFrame operators.

The library reads the marketplace tables (orders, buyers, item lines, payments,
reviews, products, sellers, coordinates and small lookups) and answers the
questions a marketplace data team asks of them: revenue trends, regional and
category rankings, payment mix, delivery performance, drivers of bad reviews,
funnels, cohort retention, buyer segmentation, many-series forecasting with
backtests, filtered exploration and experiment analysis.

Layout:

- ``orderscope.sources``: table schemas, readers, loaders and writers.
- ``orderscope.functions``: shared Column expressions (valid orders, day
  differences, exact rounding, the normal distribution function, ...).
- ``orderscope.operators``: ``DataFrame -> DataFrame`` analyses, one module per
  subject.
- ``orderscope.plans``: runnable jobs that take a SparkSession and a folder of
  tables and return a result DataFrame, writing stored outputs where the job
  calls for it.
- ``orderscope.streaming``: incremental jobs built on Structured Streaming.
"""

from orderscope.sources.tables import Tables, read_tables

__all__ = ["Tables", "read_tables"]
