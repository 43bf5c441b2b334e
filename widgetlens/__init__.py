"""widgetlens: Spark-native analytics for a post-purchase widget ad network.

After checkout a publisher shop shows a widget of other brands; the network is
paid when a shopper buys from one. The package turns the network's event,
conversion, spend and order tables into funnel, attribution, session, budget
cap, ranking, cohort, basket, monitoring, forecasting and audit results.

Layout:
  sources/    declared schemas, table readers and writers
  functions/  reusable Column expressions (safe ratios, rounding, Beta density)
  operators/  DataFrame -> DataFrame building blocks, one module per topic
  plans/      named jobs: read the tables under a folder, run operators
  streaming/  Structured Streaming ingest and incremental tables
"""

__version__ = "0.1.0"
