"""Analytics for graphs of referrals between care providers, built on Spark DataFrames."""

__version__ = "0.1.0"
