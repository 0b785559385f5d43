"""shoplake: a retail analytics warehouse built on Spark DataFrames.

Raw customer, order, order-line and product feeds become cleaned (silver)
tables, a star schema (gold), text-model enrichment, reporting marts and
operations reports. Every job is a plain function from DataFrames to a
DataFrame, so Catalyst plans each report end to end.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
