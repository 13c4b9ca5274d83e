"""Replay historical data as a series of incremental deliveries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.basics import timestamp_ntz_literal


def replay_deliveries(
    df: DataFrame, output_dir: str, num_deliveries: int
) -> Iterator[int]:
    """Write all rows to `output_dir` in equal load-time intervals, yielding after each write."""
    load_time = F.col("created_datetime")
    min_time, max_time = df.agg(F.min(load_time), F.max(load_time)).first()
    if min_time is None:
        return
    cutoffs = (
        min_time + (max_time - min_time) * step / num_deliveries
        for step in range(1, num_deliveries)
    )
    cutoff_filters = [
        F.lit(True),
        *(load_time >= timestamp_ntz_literal(cutoff) for cutoff in cutoffs),
        F.lit(False),
    ]
    for delivery_no, (reached_start, reached_end) in enumerate(
        pairwise(cutoff_filters), start=1
    ):
        df.filter(reached_start & ~reached_end).write.mode("append").parquet(output_dir)
        yield delivery_no
