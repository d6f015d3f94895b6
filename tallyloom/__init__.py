"""Turn bank and card statements into a clean, deduplicated, categorised ledger with Spark."""

__version__ = "0.1.0"
