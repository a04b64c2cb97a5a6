"""Per-bank payment metrics, failure alerts and supporting data pipelines on Apache Spark."""

__version__ = "0.3.0"
