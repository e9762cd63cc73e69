"""Return-risk and checkout-intervention analytics for cash-on-delivery shops, built on PySpark."""

__version__ = "0.1.0"
