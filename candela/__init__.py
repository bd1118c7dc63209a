"""candela: market-data analytics on Spark.

Price bars, technical indicators, risk statistics, option and futures
valuation and tree-ensemble return forecasts, all as DataFrame -> DataFrame
operators that work over every symbol and contract at once.

Layout:

- ``sources``   readers with declared schemas and the bar-cleaning rules
- ``functions`` column-expression helpers (exponential scans, normal CDF,
                 business-day arithmetic)
- ``operators`` the analytics themselves (indicators, risk, options, ...)
- ``plans``     end-to-end jobs ``job(spark, root, ...)`` that read the raw
                 tables under ``root`` and return a result DataFrame
- ``streaming`` Structured Streaming versions of the tick rollups
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
