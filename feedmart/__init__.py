"""Turn DNS blocklist feeds into an incrementally maintained lake and warehouse on Spark."""

__version__ = "0.1.0"
