"""Load corpus tables and the training tokenizer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stallbook import storage
from stallbook.llm.texts import CHUNK_BYTES
from stallbook.llm.token_ids import Encoder

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table `<name>.parquet` from `data_dir`.

    Also limits Arrow batches to `CHUNK_BYTES` unless the session already sets a limit. By default,
    a task would hold several copies of ten thousand texts in memory at once.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, CHUNK_BYTES)
    return spark.read.parquet(storage.escape_glob(f"{data_dir}/{name}.parquet"))


def load_training_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the 49,408-token word-level BPE from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Encoder(os.path.join(directory, "word_bpe_49k.json"), end_id=2, by_word=True)
