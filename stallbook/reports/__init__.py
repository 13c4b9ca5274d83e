"""Read-only reports. Each takes DataFrames of stored tables and returns a DataFrame.

Products are keyed by marketplace, root category and ASIN. String comparisons are exact, and
monetary amounts are never summed across marketplaces because their currencies differ.
"""
