"""PySpark analytics for tweet archives: accounts, activity, terms, sentiment, topics and networks."""

__version__ = "0.1.0"
