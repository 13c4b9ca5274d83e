"""Pack tokenized documents into training sequences by solving a cutting-stock problem.

The solver uses only the histogram of piece lengths, and its plan has one slot per piece. Pieces of
the same length are ranked, and each piece's sequence is computed arithmetically from its rank.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.cutting_stock import solve_cutting_stock
from stallbook.llm.texts import select_docs_with_id
from stallbook.llm.token_ids import Encoder
from stallbook.operators.ranking import running_total
from stallbook.scratch import save

# Lengths are rounded up to at most this many distinct sizes to bound the linear program and plan.
# A 4,096-token sequence is planned in steps of 8, which wastes 3.5 tokens per piece on average.
MAX_SIZES = 512

_LEAST_BUCKETS, _BUCKET_PIECES = 64, 1_000_000
_SLOT_COLUMNS = ("size", "first_rank", "slots", "first_sequence", "per_sequence")


def split_documents(
    docs: DataFrame, encoder: Encoder, max_tokens: int, id_bytes: int = 4
) -> DataFrame:
    """Tokenize documents and split those longer than a sequence every `max_tokens` tokens.

    Each piece has `doc_id`, `start`, `length`, `doc_tokens` and `ids` in the `Encoder.ids` format.
    Null or empty text yields one piece containing only the end token id. Duplicate rows yield
    duplicate pieces, and rows with a null id are dropped.
    """
    ids = encoder.ids(docs.sparkSession, "text", id_bytes).alias("ids")
    start = F.col("start")
    doc_tokens = (F.length("ids") / id_bytes).cast("bigint")
    starts = F.sequence(F.lit(0), doc_tokens - 1, F.lit(max_tokens))
    piece = F.substring(
        "ids", (start * id_bytes + 1).cast("int"), max_tokens * id_bytes
    )
    return (
        select_docs_with_id(docs)
        .select("doc_id", ids)
        .withColumn("start", F.explode_outer(starts))
        .select(
            "doc_id",
            "start",
            F.least(doc_tokens - start, F.lit(max_tokens)).alias("length"),
            doc_tokens.alias("doc_tokens"),
            piece.alias("ids"),
        )
    )


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` that keeps pieces contiguous.

    `pieces` must have `doc_id`, `start` and a `length` from 1 to `max_tokens`. Other columns are
    preserved, but an existing `sequence_id` or `offset` is replaced. Duplicate rows each get a slot.
    """
    piece_struct = F.struct("*").alias("piece")
    staged = pieces.drop("sequence_id", "offset").select(piece_struct)
    staged = save(staged.withColumn("row", F.monotonically_increasing_id()))
    lengths = staged.select("row", "piece.doc_id", "piece.start", "piece.length")
    packed = staged.join(_assign_sequence_offsets(lengths, max_tokens), "row")
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, max_tokens: int, id_bytes: int = 4
) -> DataFrame:
    """Return one row per sequence, with its pieces' `doc_ids`, `starts` and `lengths` in offset
    order, its `n_tokens`, and its `ids` zero-padded to `max_tokens`.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(piece)).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.start").alias("starts"),
            F.col("pieces.length").alias("lengths"),
            "n_tokens",
            F.rpad(concatenated_ids, max_tokens * id_bytes, F.lit(b"\0")).alias("ids"),
        )
    )


def _assign_sequence_offsets(lengths: DataFrame, max_tokens: int) -> DataFrame:
    """Return the `sequence_id` and `offset` for each `row`."""
    step = math.ceil(max_tokens / MAX_SIZES)
    capacity = max_tokens // step
    length = F.col("length")
    size = F.when(
        length.between(1, max_tokens), F.least(F.ceil(length / step), F.lit(capacity))
    )
    with_size = lengths.withColumn("size", size)
    histogram = dict(with_size.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have 1 to {max_tokens} tokens"
        )
    slots = lengths.sparkSession.createDataFrame(_build_slot_table(histogram, capacity))

    n_buckets = max(
        _LEAST_BUCKETS, max(histogram.values(), default=0) // _BUCKET_PIECES
    )
    bucket = F.pmod(F.xxhash64("doc_id", "start"), n_buckets)
    ranked = running_total(
        with_size, ["size"], ["doc_id", "start", "row"], F.lit(1), bucket
    )
    slot = F.col("weight_before") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.floor(slot / F.col("per_sequence"))
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), "weight_before"
    )
    return (
        ranked.join(F.broadcast(slots), "size")
        .filter((slot >= 0) & (slot < F.col("slots")))
        .withColumn("sequence_id", sequence_id)
        .select(
            "row",
            "sequence_id",
            (F.sum(length).over(sequence_window) - length).alias("offset"),
        )
    )


def _build_slot_table(histogram: dict[int, int], capacity: int) -> pa.Table:
    """Build a table mapping rank ranges to sequences, with one row per cutting pattern and size."""
    sizes, demand = (
        np.array(sorted(histogram.items(), reverse=True), np.int64).reshape(-1, 2).T
    )
    rows = []
    next_ranks = np.zeros_like(demand)
    next_sequence_id = 0
    for pattern, count in solve_cutting_stock(sizes, demand, capacity):
        for size_index in np.flatnonzero(pattern):
            per_sequence = pattern[size_index]
            rows.append(
                (
                    sizes[size_index],
                    next_ranks[size_index],
                    count * per_sequence,
                    next_sequence_id,
                    per_sequence,
                )
            )
        next_ranks = next_ranks + count * pattern
        next_sequence_id = next_sequence_id + count
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
