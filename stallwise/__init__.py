"""Stallwise: clean, score, label and classify marketplace product listings on Spark."""

__version__ = "0.1.0"
