"""Publishing DataFrames as named, documented tables."""
