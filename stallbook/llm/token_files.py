"""Store a tokenized corpus as binary files that a trainer can memory-map.

A corpus is a directory of shards in ascending `doc_id` order. Each shard consists of two files:

* `<name>.ids`: the documents' concatenated token ids, as little-endian unsigned integers.
* `<name>.idx`: `MAGIC`, one byte for the token id width, then the document boundaries and
  `doc_id`s, both Elias-Fano encoded. A boundary takes about 12 bits instead of 64.

The Parquet table `manifest` lists the shards in order. Each task attempt uses unique file names and
Spark commits only one attempt's rows, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stallbook import storage
from stallbook.llm.elias_fano import EliasFano
from stallbook.llm.texts import CHUNK_BYTES, select_docs_with_id, split_batches
from stallbook.llm.token_ids import Encoder
from stallbook.operators.ranking import running_total
from stallbook.sources.file_tasks import resolve_filesystem

MAGIC = b"SBTOKEF1"

# A shard is closed after the document that brings it to this many tokens or documents.
SHARD_TOKENS, SHARD_DOCUMENTS = 1 << 27, 1 << 17

MANIFEST_SCHEMA = pa.schema(
    {
        "task": pa.int64(),
        "number": pa.int64(),
        "name": pa.string(),
        "first_doc_id": pa.int64(),
        "n_docs": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

_DOCUMENT_BATCH_SIZE = 1024


class ShardReader:
    """Random-access reader for contiguous ranges of documents in a shard."""

    def __init__(self, location: str, name: str) -> None:
        fs, directory = resolve_filesystem(location)
        with fs.open_input_file(f"{directory}/{name}.idx") as index_file:
            if index_file.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{location}/{name}.idx is not an index of token ids")
            self._id_bytes = index_file.read(1)[0]
            self.boundaries = EliasFano.read(index_file)
            self.doc_ids = EliasFano.read(index_file)
        self._ids = fs.open_input_file(f"{directory}/{name}.ids")

    def __enter__(self) -> ShardReader:
        return self

    def __exit__(self, *_: object) -> None:
        self._ids.close()

    def __len__(self) -> int:
        return self.doc_ids.count

    def ids(self, start_doc: int, stop_doc: int) -> np.ndarray:
        """Return the token ids of the documents at shard positions `[start_doc, stop_doc)`."""
        start, end = self.boundaries.take(np.array([start_doc, stop_doc])).tolist()
        data = self._ids.read_at((end - start) * self._id_bytes, start * self._id_bytes)
        return np.frombuffer(data, f"<u{self._id_bytes}", end - start)


def write_token_files(
    docs: DataFrame, encoder: Encoder, location: str, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Tokenize all documents and write them to a new corpus at `location`.

    Null or empty text is stored as just the end token. Rows with duplicate ids are all stored,
    ordered by text, and rows with a null id are dropped. Empty input produces no shards.
    """
    spark = docs.sparkSession
    id_bytes = encoder.id_bytes()
    location = storage.qualify(spark, location)
    encode = encoder.for_tasks(spark, id_bytes)
    write_partition = partial(_write_shards, location, encode, id_bytes, shard_tokens)
    (
        select_docs_with_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, from_arrow_schema(MANIFEST_SCHEMA))
        .write.parquet(f"{location}/manifest")
    )


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's `doc_id`, corpus-wide `start` offset, `n_tokens` and `ids`.

    The token ids are packed into one binary value of little-endian unsigned 32-bit integers.
    """
    location = storage.qualify(spark, location)
    reader = spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA))
    manifest = reader.parquet(storage.escape_glob(f"{location}/manifest"))
    task_bucket = F.shiftright("task", 10)
    return (
        running_total(manifest, [], ["task", "number"], F.col("n_tokens"), task_bucket)
        .select("name", "weight_before")
        .repartition(max(manifest.count(), 1))
        .mapInArrow(partial(_read_shards, location), from_arrow_schema(DOCUMENT_SCHEMA))
    )


def _write_shards(
    location: str,
    encode: Callable[[pa.Array], pa.Array],
    id_bytes: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (fs, directory), partition_id = (
        resolve_filesystem(location),
        TaskContext.get().partitionId(),
    )
    rows = chain.from_iterable(
        zip(batch["doc_id"].to_pylist(), encode(batch["text"]).to_pylist())
        for batch in split_batches(batches)
    )
    for shard_idx, first_row in enumerate(rows):
        name = f"{partition_id:07}-{shard_idx:04}-{uuid.uuid4().hex}"
        doc_ids = []
        boundaries = [0]
        with fs.open_output_stream(
            f"{directory}/{name}.ids", buffer_size=1 << 20
        ) as stream:
            for doc_id, ids in islice(chain([first_row], rows), SHARD_DOCUMENTS):
                stream.write(ids)
                doc_ids.append(doc_id)
                boundaries.append(boundaries[-1] + len(ids) // id_bytes)
                if boundaries[-1] >= shard_tokens:
                    break
        with fs.open_output_stream(f"{directory}/{name}.idx") as stream:
            stream.write(MAGIC + bytes([id_bytes]))
            for values in (boundaries, doc_ids):
                stream.write(EliasFano.encode(np.array(values, np.int64)).to_bytes())
        manifest_row = (
            partition_id,
            shard_idx,
            name,
            doc_ids[0],
            len(doc_ids),
            boundaries[-1],
        )
        yield pa.record_batch(
            [[value] for value in manifest_row], schema=MANIFEST_SCHEMA
        )


def _read_shards(
    location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, shard_offset in zip(*batch.to_pydict().values()):
            with ShardReader(location, name) as shard:
                yield from _read_documents(shard, shard_offset)


def _read_documents(shard: ShardReader, shard_offset: int) -> Iterator[pa.RecordBatch]:
    start_doc = 0
    while start_doc < len(shard):
        indices = np.arange(
            start_doc, min(start_doc + _DOCUMENT_BATCH_SIZE, len(shard)) + 1
        )
        bounds = shard.boundaries.take(indices)
        count = int(bounds[:-1].searchsorted(bounds[0] + CHUNK_BYTES // 4))
        bounds = bounds[: count + 1]
        offsets = pa.py_buffer((4 * (bounds - bounds[0])).astype(np.int32))
        uint32_buffer = pa.py_buffer(
            shard.ids(start_doc, start_doc + count).astype("<u4")
        )
        ids = pa.Array.from_buffers(pa.binary(), count, [None, offsets, uint32_buffer])
        doc_ids = shard.doc_ids.take(indices[:count])
        starts = shard_offset + bounds[:-1]
        yield pa.record_batch(
            [doc_ids, starts, np.diff(bounds), ids], schema=DOCUMENT_SCHEMA
        )
        start_doc += count
