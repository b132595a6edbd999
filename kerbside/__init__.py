"""Last-mile delivery analytics and route planning on Spark."""

__version__ = "0.1.0"
