"""Spark jobs and reports for tracking prices and stock on an online marketplace."""

__version__ = "0.1.0"
