"""Named queries. Each takes a SparkSession and a snapshot directory and returns a DataFrame.

Reports read the snapshot in place and also accept a live warehouse. Jobs that write are dry-run
on isolated copies, showing their effect on a deployment without modifying it.

`sql/` contains reference implementations of most queries in DuckDB SQL; see `statements`.
"""
