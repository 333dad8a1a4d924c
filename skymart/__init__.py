"""Marketing and e-commerce analytics on Spark: mailing statistics, incremental visit loads, orders mart."""

__version__ = "0.1.0"
