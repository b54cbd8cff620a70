"""Change-data capture and wide-column tables on Spark DataFrames and Structured Streaming."""

__version__ = "0.1.0"
