"""Hand texts to tasks in pieces of bounded size, and split them into words there.

Unless an operator says otherwise, a word is a run of anything but ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stallbook.functions.basics import ColumnOrName
from stallbook.llm.arrays import mix64

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Working arrays take some twenty times the text that they describe.
CHUNK_BYTES = 4 << 20

_SHORT_WORD_BYTES = 32


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """The `doc_id` and `text` of the rows that have an id; no result could name the others."""
    return docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint"), "text"
    )


def id_fold(folds: int) -> Column:
    """A document's fold, the same in every run: the CRC-32 of its id as text, modulo `folds`."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of about `size` bytes. No text is cut."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(ends // size)) + 1).tolist()
    return (slice(start, stop) for start, stop in pairwise([0, *cuts, len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about `CHUNK_BYTES` of `text` at most."""
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"]))


def map_texts(
    text: ColumnOrName,
    compute: Callable[[pa.Array], pa.Array],
    result: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """A column that `compute` derives from chunks of texts, in which null is the empty text."""

    def apply(texts: pa.Array) -> pa.Array:
        parts = (
            texts[chunk].fill_null("") for chunk in chunk_slices(texts, chunk_bytes)
        )
        return pa.concat_arrays([compute(part).cast(result) for part in parts])

    return F.arrow_udf(apply, from_arrow_type(result))(text)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts in UTF-8, whose `split` and `lower` know ASCII only. Null is the empty text."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The offsets at which a text's words start and stop."""
    octets = np.frombuffer(text, np.uint8)
    in_word = (octets != 0x20) & ((octets < 0x09) | (octets > 0x0D))
    changes = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return changes[::2], changes[1::2]


def hash_words(text: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word. Short words are hashed all at once, eight bytes at a time."""
    lengths = stops - starts
    eights = np.ndarray(len(text), "<u8", text + bytes(8), strides=1)
    hashes, unfinished = mix64(lengths.view(np.uint64)), slice(None)
    for done in range(0, _SHORT_WORD_BYTES, 8):
        surplus = 8 * np.maximum(done + 8 - lengths[unfinished], 0).view(np.uint64)
        own_bytes = eights[starts[unfinished] + done] << surplus
        hashes[unfinished] = mix64(hashes[unfinished] + own_bytes)
        unfinished = np.flatnonzero(lengths > done + 8)
    hashes[unfinished] = [
        xxhash.xxh3_64_intdigest(text[starts[n] : stops[n]]) for n in unfinished
    ]
    return hashes


@dataclass(frozen=True)
class EncodedWords:
    """The words of some texts, end to end, as `codes` into `distinct`.

    Text `i` has the words from `bounds[i]` up to `bounds[i + 1]`. What depends on a word's
    spelling alone is worked out once for each distinct word.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split at ASCII white space. `distinct` may also hold the empty text, which is no word."""
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = lists.flatten().dictionary_encode()
        bounds = lists.offsets.to_numpy()
        codes = encoded.indices.to_numpy()
        gaps = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, gaps),
            bounds - gaps.searchsorted(bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Combine one value for each word into one for each text, or zero if it has no words."""
        filled = self.counts > 0
        combined = combine.reduceat(values, self.bounds[:-1][filled])
        result = np.zeros(len(filled), combined.dtype)
        result[filled] = combined
        return result
