"""Feed-agnostic DataFrame operators.

Each operator is a function from DataFrames to DataFrames that takes column
names as arguments; none knows about any particular feed.
"""
