"""Spark jobs that turn an oil regulator's mainframe tapes into validated analytics tables."""

__version__ = "0.1.0"
