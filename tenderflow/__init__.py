"""Public-procurement analytics on PySpark: find the contracts that will soon be tendered again."""

__version__ = "0.1.0"
