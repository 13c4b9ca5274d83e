"""Scalar expressions. Like Spark's built-in functions, they accept Columns or column names."""
