"""Column expressions for racing rules and text formats, using only Spark built-in functions.

All expressions are row-wise, so they also work on streaming DataFrames.
"""
