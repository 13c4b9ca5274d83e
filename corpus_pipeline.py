"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory.
All stages except the last preserve the input columns, regardless of their names. Null text is
treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.llm import queries
from stallbook.llm.decontamination import drop_contaminated
from stallbook.llm.inputs import read_input, load_training_encoder
from stallbook.llm.packing import assemble_sequences, split_documents, pack_pieces
from stallbook.llm.simhash import drop_near_duplicates
from stallbook.llm.substring_dedup import remove_repeats
from stallbook.llm.toxicity import drop_toxic
from stallbook.scratch import save


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop the documents it flags."""
    model = queries.build_toxicity_model(spark, docs, sf_dir)
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster. Also drop duplicate rows and null IDs."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, recompute `n_chars`, and drop documents that lose every word."""
    return remove_repeats(docs, queries.WINDOW_WORDS)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the corpus's benchmark."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its padded token IDs and source pieces."""
    encoder = load_training_encoder()
    seq_len = queries.SEQUENCE_TOKENS
    id_bytes = encoder.id_bytes()
    packed = pack_pieces(split_documents(docs, encoder, seq_len, id_bytes), seq_len)
    return assemble_sequences(packed, seq_len, id_bytes)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeats),
    ("benchmark_decontamination", without_benchmark_text),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared scratch directory."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
