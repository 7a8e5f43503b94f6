"""Cleaning, warehousing and analysis of investment-fund feeds on Spark DataFrames."""

__version__ = "0.1.0"
