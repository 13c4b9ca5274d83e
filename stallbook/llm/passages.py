"""Find and verify repeated passages in a corpus.

A *window* is a fixed number of consecutive words, and a *joint* is the overlap of two adjacent
windows. They are the edges and nodes of a de Bruijn graph. A joint is a *branch point* if it occurs
in more than one context, i.e. with different surrounding words. The windows between consecutive
branch points always occur together and form a *passage*, so every occurrence of a repeated window
lies within an occurrence of a repeated passage.

Each step processes one shard of documents at a time and emits one row per distinct hash, so even a
passage that appears in every document costs only one row per shard.

1. Each joint's *anchor* is its minimizer, the minimum hash of its word n-grams, which it shares
   with about a dozen adjacent joints. If an anchor has a single context, none of its joints is a
   branch point. This prunes most joints without shuffling them.
2. The remaining joints are compared individually to find the branch points.
3. A passage is verified as repeated if the SHA-256 of its words occurs at least twice.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stallbook.llm.arrays import isin_sorted, mix64, concat_ranges, find_runs
from stallbook.llm.texts import as_bytes, hash_words, word_spans
from stallbook.operators.joins import lookup_join

# Longer passages are split into overlapping phrases of this many windows to limit automaton depth.
PHRASE_WINDOWS = 1024

# A hash has at most one row per shard. Above this limit, use a join instead of a window function
# to avoid shuffling all of its rows to one partition.
GATHERED_ROWS = 1_000_000

_LONG = pa.int64()
_CONTEXT_SCHEMA = pa.schema({"shard": _LONG, "key": _LONG, "context": _LONG})
_PHRASE_SCHEMA = pa.schema(
    {"digest": pa.binary()}
    | dict.fromkeys(("count", "shard", "document", "start", "stop"), _LONG)
)

# Sentinel for a key that has multiple contexts within one shard.
_MULTIPLE_CONTEXTS = 0
_HASH_BASE = 0x9E3779B97F4A7C15
_DOCUMENT_BITS = np.uint64(32)


def find_recurring_phrases(
    sharded_df: DataFrame, shard_count: int, window_words: int
) -> DataFrame:
    """Return the repeated phrases in each `shard`, with their corpus-wide `occurrences`.

    `sharded_df` has the columns `shard` and `text`, and each shard must fit in a task's memory. A
    phrase is the word range [`start`, `stop`) of a `document`, indexed in `sort_shard` order.
    """
    if window_words < 2:
        raise ValueError("a window needs at least two words")
    shards = sharded_df.groupBy("shard")
    joint_words = window_words - 1
    anchors_df = shards.applyInArrow(
        lambda docs: _anchor_contexts(joint_words, docs),
        from_arrow_schema(_CONTEXT_SCHEMA),
    )
    joints_df = shards.cogroup(
        _multi_context_keys_by_shard(anchors_df, shard_count)
    ).applyInArrow(
        lambda docs, keys: _joint_contexts(joint_words, docs, keys),
        from_arrow_schema(_CONTEXT_SCHEMA),
    )
    phrases_df = shards.cogroup(
        _multi_context_keys_by_shard(joints_df, shard_count)
    ).applyInArrow(
        lambda docs, keys: _extract_phrases(joint_words, docs, keys),
        from_arrow_schema(_PHRASE_SCHEMA),
    )
    counts_df = _aggregate_across_shards(
        phrases_df, "digest", shard_count, occurrences=F.sum("count")
    )
    return counts_df.where("occurrences > 1").drop("digest", "count")


def sort_shard(shard: pa.Table) -> pa.Table:
    """Sort a shard by text so document indices are consistent across steps and task retries."""
    return shard.sort_by("text")


@dataclass(frozen=True)
class _HashedShard:
    """Rolling hash state over a shard's concatenated word hashes.

    `edges` holds the document boundaries, each marked by a unique sentinel word.
    """

    edges: np.ndarray
    sums: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> _HashedShard:
        texts = as_bytes(sort_shard(docs)["text"])
        shard_id = np.uint64(docs["shard"][0].as_py())
        joined_text = b" ".join(texts)
        doc_indices = np.arange(len(texts) + 1)
        starts, stops = word_spans(joined_text)
        bounds = starts.searchsorted(np.cumsum([0, *map(len, texts)]) + doc_indices)
        sentinels = mix64((shard_id << _DOCUMENT_BITS) + doc_indices.astype(np.uint64))
        word_hashes = np.insert(
            hash_words(joined_text, starts, stops), bounds, sentinels
        )
        powers = np.cumprod(np.full(len(word_hashes), _HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(word_hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        return cls(
            bounds + doc_indices,
            np.append(np.uint64(0), np.cumsum(word_hashes * powers)),
            inverse_powers,
        )

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the polynomial hash of each word range."""
        range_sums = self.sums[starts + lengths] - self.sums[starts]
        return mix64(range_sums * self.scales[starts]).view(np.int64)

    def joints(self, joint_words: int) -> np.ndarray:
        """Return the start offset of every joint (window overlap)."""
        return concat_ranges(
            self.edges[:-1] + 1, np.maximum(np.diff(self.edges) - joint_words, 0)
        )

    def stretches(self, joint_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start and length of each run of joints sharing a minimizer n-gram."""
        ngram_words = (joint_words + 2) // 3
        min_positions = np.arange(len(self.scales) - ngram_words + 1, dtype=np.int32)
        min_hashes = self.hashes(min_positions, ngram_words)
        width = 1
        while shift := min(width, joint_words - ngram_words + 1 - width):
            min_positions = np.where(
                min_hashes[shift:] < min_hashes[:-shift],
                min_positions[shift:],
                min_positions[:-shift],
            )
            min_hashes = np.minimum(min_hashes[shift:], min_hashes[:-shift])
            width = width + shift
        joint_starts = self.joints(joint_words)
        run_starts, run_lengths = find_runs(min_positions[joint_starts])
        return (
            min_hashes[joint_starts[run_starts]],
            joint_starts[run_starts],
            run_lengths,
        )


def _aggregate_across_shards(
    df: DataFrame, key: str, shard_count: int, **aggs: Column
) -> DataFrame:
    """Add per-key aggregates, using a window (one shuffle) or, for high shard counts, a join."""
    if shard_count <= GATHERED_ROWS:
        return df.withColumns(
            {name: agg.over(Window.partitionBy(key)) for name, agg in aggs.items()}
        )
    return lookup_join(
        df, df.groupBy(key).agg(*(agg.alias(name) for name, agg in aggs.items())), [key]
    )


def _multi_context_keys_by_shard(
    contexts_df: DataFrame, shard_count: int
) -> GroupedData:
    """Return the keys that have more than one context in the corpus, grouped by shard."""
    min_max_df = _aggregate_across_shards(
        contexts_df, "key", shard_count, low=F.min("context"), high=F.max("context")
    )
    has_multiple_contexts = (F.col("low") == _MULTIPLE_CONTEXTS) | (
        F.col("low") != F.col("high")
    )
    return (
        min_max_df.where(has_multiple_contexts).select("shard", "key").groupBy("shard")
    )


def _aggregate_contexts_by_key(
    docs: pa.Table, keys: np.ndarray, contexts: np.ndarray
) -> pa.Table:
    """Return one `_CONTEXT_SCHEMA` row per distinct key."""
    order = np.argsort(keys)
    keys, contexts, (run_starts, _) = (
        keys[order],
        contexts[order],
        find_runs(keys[order]),
    )
    min_contexts = np.minimum.reduceat(contexts, run_starts)
    max_contexts = np.maximum.reduceat(contexts, run_starts)
    columns = keys[run_starts], np.where(
        min_contexts == max_contexts, min_contexts, _MULTIPLE_CONTEXTS
    )
    return pa.table(
        [pa.repeat(docs["shard"][0], len(run_starts)), *columns], schema=_CONTEXT_SCHEMA
    )


def _anchor_contexts(joint_words: int, docs: pa.Table) -> pa.Table:
    """Return each anchor's context hash, covering its joints plus one word on either side."""
    hashed_shard = _HashedShard.of(docs)
    anchors, starts, lengths = hashed_shard.stretches(joint_words)
    return _aggregate_contexts_by_key(
        docs, anchors, hashed_shard.hashes(starts - 1, lengths + joint_words + 1)
    )


def _joint_contexts(
    joint_words: int, docs: pa.Table, candidate_anchors: pa.Table
) -> pa.Table:
    """Return a context hash for each joint of the candidate (multi-context) anchors.

    The hash covers the joint plus one word on either side.
    """
    hashed_shard = _HashedShard.of(docs)
    anchors, starts, lengths = hashed_shard.stretches(joint_words)
    is_candidate = isin_sorted(anchors, np.sort(candidate_anchors["key"].to_numpy()))
    starts = concat_ranges(starts[is_candidate], lengths[is_candidate])
    contexts = hashed_shard.hashes(starts - 1, joint_words + 2)
    return _aggregate_contexts_by_key(
        docs, hashed_shard.hashes(starts, joint_words), contexts
    )


def _extract_phrases(
    joint_words: int, docs: pa.Table, branch_points: pa.Table
) -> pa.Table:
    """Return the count and first location of each phrase between consecutive branch points."""
    hashed_shard = _HashedShard.of(docs)
    joint_starts = hashed_shard.joints(joint_words)
    is_branch = pc.is_in(
        hashed_shard.hashes(joint_starts, joint_words),
        branch_points["key"].combine_chunks(),
    )
    branch_starts = joint_starts[is_branch.to_numpy(zero_copy_only=False)]
    doc_indices = hashed_shard.edges.searchsorted(branch_starts) - 1
    branch_locations = zip(
        doc_indices.tolist(),
        (branch_starts - hashed_shard.edges[doc_indices] - 1).tolist(),
    )

    texts = as_bytes(sort_shard(docs)["text"])
    shard_id = docs["shard"][0].as_py()
    counts, first_locations = Counter(), {}
    for doc_index, doc_branches in groupby(branch_locations, itemgetter(0)):
        words = texts[doc_index].split()
        for (_, branch), (_, next_branch) in pairwise(doc_branches):
            for start in range(branch, next_branch, PHRASE_WINDOWS):
                stop = min(start + PHRASE_WINDOWS, next_branch) + joint_words
                digest = hashlib.sha256(b" ".join(words[start:stop])).digest()
                counts[digest] += 1
                first_locations.setdefault(digest, (shard_id, doc_index, start, stop))
    rows = [
        (digest, count, *first_locations[digest]) for digest, count in counts.items()
    ]
    return pa.table(
        pa.array(rows, pa.struct(_PHRASE_SCHEMA)).flatten(), schema=_PHRASE_SCHEMA
    )
