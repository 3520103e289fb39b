"""martlet: order analytics for an online marketplace, built on Spark DataFrames.

The package loads raw marketplace exports (orders, items, payments, customers,
products and a category lookup), audits their quality, builds a validated star
schema (an order fact, an item fact and a daily calendar) and computes the KPI
and dashboard analyses on top of it.  Every operator is a DataFrame-to-DataFrame
function, so Catalyst plans the whole job and it runs unchanged on a cluster.
"""

__all__ = ["session", "schemas"]
