"""Clickstream reports, customer segments and cart-to-purchase models on Apache Spark."""

__version__ = "0.1.0"
