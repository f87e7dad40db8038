"""flatloom: flatten nested seat-offer messages into analytical tables with Spark."""

__version__ = "0.1.0"
