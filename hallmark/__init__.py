"""hallmark: retail analytics for a jewellery chain on Apache Spark.

Sales lines, stock counts, the catalogue, customers and board metal rates go
in; inventory decisions (ABC classes, blocked capital, turnover, reorder
points, EOQ), demand forecasts (seasonal decomposition, per-series SARIMA,
festival uplift, procurement calendars), pricing analysis (discount leakage,
policy checks, basket effects), RFM segments and sales-mix reports come out.

Every operator is a ``DataFrame -> DataFrame`` function that keeps the work
on Spark executors; business rules are parameters with the chain's defaults.
"""

__version__ = "0.1.0"
