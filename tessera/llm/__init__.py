"""Operators that prepare text for training language models, each on Spark DataFrames."""
