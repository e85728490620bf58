"""Purchase history and gross merchandise value (GMV) analytics on Apache Spark."""

__version__ = "0.1.0"
