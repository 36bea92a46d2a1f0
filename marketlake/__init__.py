"""Marketplace warehouse on Spark: land raw commerce extracts, clean them into silver,
build a star schema in gold, check data quality and report on orders, sellers, buyers
and weather, all as partitioned DataFrame jobs."""

__version__ = "0.1.0"
