"""tickloom: trade, bar and strategy analytics for exchange market data on Spark.

Every operator is a function from DataFrames to DataFrames. Nothing collects
data rows to the Spark driver; per-symbol work partitions by symbol and keeps
trade-level work partitioned by symbol and time bucket.
"""

__version__ = "0.1.0"
