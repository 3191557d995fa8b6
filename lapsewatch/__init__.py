"""Customer churn and retention analytics for marketplace orders, on PySpark."""

__version__ = "0.1.0"
