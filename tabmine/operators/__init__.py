"""Operators that transform DataFrames or aggregate them into small summaries."""
