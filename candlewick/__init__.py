"""candlewick: market price bars (OHLCV) on Spark.

One set of DataFrame operators serves both historical tables and live
streams: clean and deduplicate feeds, build and resample bars, compute
moving averages, profit and volume leaders per time window, and the
Relative Strength Index with overbought and oversold zones.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
