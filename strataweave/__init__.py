"""Data modelling on Spark: load, normalise, audit and update tables, documents and graphs."""

__version__ = "0.1.0"
