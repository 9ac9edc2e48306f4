"""Cloud billing analytics on Spark: load invoice exports into a star schema and report on costs."""

__version__ = "0.1.0"
