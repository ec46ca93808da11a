"""Tallyhouse: a sales warehouse for online shops, built on PySpark."""

__version__ = "0.1.0"
