"""Remove repeated passages from a corpus using Aho-Corasick matching.

A single automaton of all repeated phrases would grow with the corpus. Instead, documents are
sharded so that similar ones are co-located, and each shard is scanned with automata built from only
the phrases that may occur in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stallbook.functions.basics import let
from stallbook.llm.passages import sort_shard, find_recurring_phrases
from stallbook.llm.texts import as_bytes, word_spans
from stallbook.operators.joins import lookup_join
from stallbook.scratch import save

# Average text bytes per shard, and phrase bytes per automaton (each takes 80 bytes of memory).
SHARD_BYTES, AUTOMATON_BYTES = 1 << 20, 1 << 20

# Automata are freed recursively, so phrases with extremely long words are searched for separately.
_MAX_AUTOMATON_DEPTH = 30_000

_ROW_BYTES = 64
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_REPEATS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def find_repeats(
    docs_df: DataFrame,
    window_words: int = 35,
    shard_bytes: int = SHARD_BYTES,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Mark every word in a window of `window_words` words that occurs more than once in `docs_df`.

    Returns each row's `doc_id`, `n_words`, `n_removed`, the marked word `spans` (zero-based
    `start`, exclusive `stop`), the `text` with those spans removed, and the other columns in the
    `row` struct. All occurrences are marked, including the first, so duplicate rows have all their
    windows removed. Matching is exact on words and ignores the whitespace between them; the
    remaining text keeps its whitespace. Null text stays null, and rows with a null id are dropped.
    """
    row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    valid_df = docs_df.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint"), "text", row_struct
    )
    sharded_df, shard_count = _shard_by_minhash(valid_df, shard_bytes)
    phrases_df = find_recurring_phrases(sharded_df, shard_count, window_words)

    def process_shard(shard: pa.Table, shard_phrases: pa.Table) -> pa.Table:
        shard = sort_shard(shard)
        result_columns = pa.array(
            _scan_shard(shard, shard_phrases, automaton_bytes),
            pa.struct(_REPEATS_SCHEMA),
        ).flatten()
        return pa.table(
            [shard["doc_id"], shard["row"], *result_columns], schema.fieldNames()
        )

    schema = StructType(
        [*valid_df.drop("text").schema, *from_arrow_schema(_REPEATS_SCHEMA)]
    )
    repeats_df = (
        sharded_df.groupBy("shard")
        .cogroup(phrases_df.groupBy("shard"))
        .applyInArrow(process_shard, schema)
    )
    text = F.col("kept").cast("string").alias("text")
    return repeats_df.select("doc_id", "n_words", "n_removed", "spans", text, "row")


def remove_repeats(docs_df: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove the spans marked by `find_repeats`, updating `n_chars` (if present) on modified rows.

    Rows with all their words removed are dropped, and rows with none removed are unchanged.
    """
    deduped_df = find_repeats(docs_df, window_words).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs_df.columns:
        text_length = F.length("text").cast(docs_df.schema["n_chars"].dataType)
        is_modified = F.col("n_removed") > 0
        row = row.withField(
            "n_chars", F.when(is_modified, text_length).otherwise(F.col("row.n_chars"))
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def _minhash_key(words: Column) -> Column:
    """Return the MinHash of a text's word bigrams, which near duplicates are likely to share."""
    bigram_hashes = F.zip_with(
        F.array_prepend(words, ""), words, lambda a, b: F.xxhash64(a, b)
    )
    return F.zeroifnull(F.array_min(bigram_hashes))


def _shard_by_minhash(df: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a `shard` column, and the shard count.

    Rows with the same MinHash key share a shard. Keys too large for one shard are salted.
    """
    df = df.withColumn("family", let(F.split("text", " "), _minhash_key))
    row_bytes = F.zeroifnull(F.octet_length("text")) + _ROW_BYTES
    key_sizes_df = save(
        df.groupBy("family").agg((F.sum(row_bytes) / shard_bytes).alias("shards"))
    )
    shard_count = key_sizes_df.agg(F.ceil(F.sum("shards"))).first()[0] or 1
    skewed_keys_df = save(key_sizes_df.where("shards > 1").hint("rebalance"))
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil("shards"))
    shard = F.pmod(F.xxhash64("family", salt), F.lit(shard_count)).alias("shard")
    sharded_df = lookup_join(df, skewed_keys_df, ["family"], "left").select(
        shard, "doc_id", "text", "row"
    )
    return sharded_df, shard_count


def _scan_shard(docs: pa.Table, phrases: pa.Table, automaton_bytes: int) -> list[tuple]:
    """Search a shard's documents for its repeated phrases and remove the matches."""
    doc_words = [text.split() for text in as_bytes(docs["text"])]
    locations = sorted(
        zip(*phrases.select(["document", "start", "stop"]).to_pydict().values())
    )
    patterns = (
        _to_search_string(doc_words[doc_index][start:stop])
        for doc_index, start, stop in locations
    )
    lines = list(map(_to_search_string, doc_words))
    matches = [[] for _ in doc_words]
    for search in _build_automata(patterns, automaton_bytes):
        for line, doc_matches in zip(lines, matches):
            doc_matches.extend(search(line))
    texts = docs["text"].cast(pa.large_binary()).to_pylist()
    return list(map(_remove_matches, texts, lines, matches))


def _to_search_string(words: list[bytes]) -> str:
    """Join words using one character per byte, padded with spaces so only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automata(phrases: Iterable[str], automaton_bytes: int) -> Iterator[Callable]:
    """Yield search functions that return the end index and length of each match.

    The automaton is reused, so each function is only valid until the next one is requested.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    size = 0
    for phrase in phrases:
        if len(phrase) > _MAX_AUTOMATON_DEPTH:
            yield partial(_find_all, phrase)
            continue
        automaton.add_word(phrase)
        if (size := size + len(phrase)) >= automaton_bytes:
            automaton.make_automaton()
            yield automaton.iter
            automaton.clear()
            size = 0
    if size:
        automaton.make_automaton()
        yield automaton.iter


def _find_all(phrase: str, line: str) -> Iterator[tuple[int, int]]:
    start = -1
    while (start := line.find(phrase, start + 1)) >= 0:
        yield start + len(phrase) - 1, len(phrase)


def _remove_matches(
    text: bytes | None, line: str, matches: list[tuple[int, int]]
) -> tuple:
    """Remove the words matched in `line` from `text` and return a `_REPEATS_SCHEMA` row."""
    if not matches:
        return line.count(" ") - 1, 0, [], text
    space_offsets = np.flatnonzero(
        np.frombuffer(line.encode("latin-1"), np.uint8) == ord(" ")
    )
    ends, lengths = np.array(matches).T
    start_counts = np.bincount(
        space_offsets.searchsorted(ends - lengths + 1), minlength=len(space_offsets)
    )
    end_counts = np.bincount(
        space_offsets.searchsorted(ends), minlength=len(space_offsets)
    )
    is_matched = np.cumsum(start_counts - end_counts) > 0
    span_bounds = np.flatnonzero(np.diff(is_matched, prepend=False))

    word_starts = np.append(word_spans(text)[0], len(text))
    byte_offsets = [0, *word_starts[span_bounds], len(text)]
    deduped_text = b"".join(
        text[start:stop] for start, stop in zip(byte_offsets[::2], byte_offsets[1::2])
    )
    deduped_text = deduped_text.rstrip() if is_matched[-2] else deduped_text
    return (
        len(space_offsets) - 1,
        is_matched.sum(),
        list(zip(span_bounds[::2], span_bounds[1::2])),
        deduped_text,
    )
