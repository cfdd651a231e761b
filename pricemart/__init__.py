"""pricemart: a Spark-native warehouse for retail price and availability history.

The package turns landed catalog lines, provider payloads and daily price snapshots into a
star schema (brand, category, product and date dimensions around a daily price fact), loads it
first-write-wins and idempotently, and reports on current prices, movers, volatility, promotion
intensity and stock-outs. Every job is a DataFrame plan; nothing passes table rows through
Python.

Layout:

* ``functions``  column expressions: exact ratio rounding, calendar attributes, text rules.
* ``sources``    typed readers of the landed feeds, CSV catalog files and JSON payloads.
* ``operators``  DataFrame-to-DataFrame steps: catalog normalisation, dimension and fact
  loading, quality checks, reports, time-series and sketch analytics.
* ``plans``      jobs that touch storage: the on-disk warehouse, run dispatch, CSV exports.
* ``streaming``  Structured Streaming loads and monitors.
"""

__version__ = "0.1.0"
