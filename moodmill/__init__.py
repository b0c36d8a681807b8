"""Sentiment classification and analytics for comments, on Apache Spark."""

__version__ = "0.1.0"
