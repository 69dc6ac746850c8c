"""A Spark data lake that turns raw market quote files into scored, searchable documents."""

__version__ = "0.1.0"
