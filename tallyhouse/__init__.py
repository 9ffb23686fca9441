"""Order, revenue, catalogue and log analytics for a web shop, built on PySpark."""

__version__ = "0.1.0"
