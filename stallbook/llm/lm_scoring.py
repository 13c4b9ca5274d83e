"""Train a log-bilinear language model on a corpus, and score documents with it.

A text is tokenized into ASCII-lowercased words followed by one `END_TOKEN`. The neural model
predicts *symbols*: the most frequent tokens each have a dedicated symbol, and the rest are hashed
by suffix into shared symbols. A symbol's probability is split among its tokens in proportion to
their smoothed counts, with mass reserved for one unseen token. Scores are therefore normalized and
depend on every token count.

Only a bounded vocabulary of frequent tokens is sent to the tasks. The remaining counts stay in a
DataFrame and are looked up with a join, so frequent words cannot skew that join.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.arrays import worker_singleton, sum_over_tasks
from stallbook.llm.log_bilinear import LogBilinear, Scorer
from stallbook.llm.texts import (
    EncodedWords,
    select_docs_with_id,
    split_batches,
    map_texts,
)
from stallbook.operators.joins import lookup_join
from stallbook.scratch import save

# Words are never empty, so the empty string is safe as the end-of-text marker and context padding.
END_TOKEN = ""
SMOOTHING = 0.5

_ENDING_BYTES, _FREQUENT_BYTES = 3, 64
_SCORE_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "log_counts": pa.float64(),
        "log_symbols": pa.float64(),
        "rare": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. Tasks average their weights after each of `stages` corpus shards."""

    own_symbols: int = 1536
    shared_symbols: int = 512
    context: int = 2
    dimension: int = 24
    stages: int = 3
    frequent_tokens: int = 200_000


@dataclass(frozen=True)
class Vocabulary:
    """The frequent `tokens` and their `counts`: `END_TOKEN` first, then by descending count."""

    tokens: pa.Array
    counts: np.ndarray
    own_symbols: int
    shared_symbols: int

    def encode(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's vocabulary index (-1 if out of vocabulary) and symbol id."""
        indices = pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()
        suffixes = pc.binary_slice(
            tokens.cast(pa.binary()), -_ENDING_BYTES
        ).dictionary_encode()
        suffix_hashes = np.fromiter(
            map(zlib.crc32, suffixes.dictionary.to_pylist()), np.int64
        )
        shared_ids = (
            self.own_symbols
            + suffix_hashes[suffixes.indices.to_numpy()] % self.shared_symbols
        )
        return indices, np.where(
            (indices >= 0) & (indices < self.own_symbols), indices, shared_ids
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    `counts` holds every training `token` and its `count`; `masses` the smoothed totals per symbol.
    """

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    masses: np.ndarray
    network: LogBilinear


def train_language_model(
    docs: DataFrame, config: ModelConfig = ModelConfig()
) -> LanguageModel:
    """Count the tokens in `docs` and train a model on all of them.

    Null text is treated as empty, and rows are not deduplicated. The counts are exact, but the
    network's weights also depend on partitioning. Empty input gives a model with no known tokens.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_tokens, "token string, count bigint"
    )
    counts = save(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))
    vocabulary = _build_vocabulary(counts, config)
    masses, train_tokens, distinct_tokens = _symbol_masses(counts, vocabulary)

    network = LogBilinear.untrained(
        masses / masses.sum(), config.context, config.dimension
    )
    for stage in range(config.stages):
        shard = docs.filter(
            F.pmod(F.xxhash64("doc_id"), config.stages) == stage
        ).select("text")
        train_fn = partial(_train_partition, vocabulary, network, stage)
        totals = sum_over_tasks(shard, train_fn, len(network.weights) + 1)
        mean_update = totals[:-1] / max(totals[-1], 1)
        network = replace(
            network, weights=(network.weights + mean_update).astype(np.float32)
        )
    return LanguageModel(
        counts, train_tokens, distinct_tokens, vocabulary, masses, network
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score` and `score` per row.

    Both scores are log10 probabilities of the whole text: `base_score` uses only smoothed unigram
    counts, and `score` uses the full model. Null or empty text is scored as one `END_TOKEN`.
    Duplicate rows are preserved, and rows with a null id are dropped.
    """
    scorer = worker_singleton(docs.sparkSession, partial(Scorer, model.network))
    score_fn = partial(_score_texts, model.vocabulary, scorer, model.masses)
    scored = select_docs_with_id(docs).select(
        "doc_id", map_texts("text", score_fn, _SCORE_TYPE).alias("sums")
    )
    scored = save(
        scored.select(F.monotonically_increasing_id().alias("row"), "doc_id", "sums.*")
    )
    rare_token_stats = (
        lookup_join(
            scored.select("row", F.explode("rare").alias("token")),
            model.counts,
            ["token"],
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_gain"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_gain")
    log_total = np.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    return scored.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * float(log_total)).alias("base_score"),
        (log_counts + F.col("log_symbols")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> EncodedWords:
    words = EncodedWords.split(pc.ascii_lower(texts))
    distinct = pa.concat_arrays(
        [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    return EncodedWords(distinct, codes, words.bounds + np.arange(len(words.bounds)))


def _context_windows(
    tokens: EncodedWords, symbols: np.ndarray, context_size: int
) -> np.ndarray:
    """Return the symbols preceding each token within its text, nearest first."""
    positions = np.arange(len(symbols)) - np.repeat(tokens.bounds[:-1], tokens.counts)
    return np.stack(
        [
            np.roll(symbols, lag) * (positions >= lag)
            for lag in range(1, context_size + 1)
        ],
        1,
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        tokens = _tokenize(batch["text"])
        counts = np.bincount(tokens.codes, minlength=len(tokens.distinct))
        yield pa.record_batch({"token": tokens.distinct, "count": counts}).filter(
            counts > 0
        )


def _build_vocabulary(counts: DataFrame, config: ModelConfig) -> Vocabulary:
    short_tokens = counts.filter(F.octet_length("token") <= _FREQUENT_BYTES)
    ranked = short_tokens.orderBy(F.col("token") != END_TOKEN, F.desc("count"), "token")
    top_tokens = ranked.limit(config.frequent_tokens).toArrow() or pa.table(
        {"token": [END_TOKEN], "count": [0]}
    )
    tokens = top_tokens["token"].combine_chunks()
    n_dedicated = min(config.own_symbols, len(top_tokens))
    return Vocabulary(
        tokens, top_tokens["count"].to_numpy(), n_dedicated, config.shared_symbols
    )


def _symbol_masses(
    counts: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, int, int]:
    """Return the smoothed count per symbol, and the total and distinct training token counts."""
    suffix = F.substring(F.col("token").cast("binary"), -_ENDING_BYTES, _ENDING_BYTES)
    by_bucket = counts.groupBy(F.crc32(suffix) % vocabulary.shared_symbols)
    bucket_stats = by_bucket.agg(F.sum("count"), F.count("*")).toArrow()
    buckets, totals, distinct_counts = (
        column.to_numpy() for column in bucket_stats.columns
    )
    shared_masses = np.full(vocabulary.shared_symbols, SMOOTHING)
    shared_masses[buckets] += totals + SMOOTHING * distinct_counts

    dedicated_counts = vocabulary.counts[: vocabulary.own_symbols]
    _, dedicated_token_buckets = replace(vocabulary, own_symbols=0).encode(
        vocabulary.tokens[: len(dedicated_counts)]
    )
    np.subtract.at(
        shared_masses,
        dedicated_token_buckets,
        dedicated_counts + SMOOTHING * (dedicated_counts > 0),
    )
    return (
        np.append(dedicated_counts + SMOOTHING, shared_masses),
        int(totals.sum()),
        int(distinct_counts.sum()),
    )


def _train_partition(
    vocabulary: Vocabulary,
    start: LogBilinear,
    stage: int,
    batches: Iterable[pa.RecordBatch],
) -> np.ndarray:
    """Return a partition's weight update scaled by its token count, with that count appended."""
    # A plain copy would keep the unpickled dtype object, which makes `np.add.at` ten times slower.
    network = replace(start, weights=start.weights.astype(np.float32))
    n_tokens = 0
    rng = np.random.default_rng([stage, TaskContext.get().partitionId()])
    squared_grad_sum = np.ones_like(network.weights)
    vocabulary = replace(vocabulary, tokens=vocabulary.tokens[: vocabulary.own_symbols])
    for batch in split_batches(batches):
        tokens = _tokenize(batch["text"])
        symbols = vocabulary.encode(tokens.distinct)[1][tokens.codes]
        network.learn(
            _context_windows(tokens, symbols, network.context),
            symbols,
            squared_grad_sum,
            rng,
        )
        n_tokens += len(symbols)
    return np.append(network.weights - start.weights, 1) * n_tokens


def _score_texts(
    vocabulary: Vocabulary,
    scorer: Callable[[], Scorer],
    masses: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    """Return each text's partial scores as `_SCORE_TYPE`, treating `rare` tokens as unseen."""
    tokens = _tokenize(texts)
    vocab_indices, symbols = vocabulary.encode(tokens.distinct)
    counts = np.where(vocab_indices >= 0, vocabulary.counts[vocab_indices], 0)
    symbols = symbols[tokens.codes]
    log_probs = scorer().log_probabilities(
        _context_windows(tokens, symbols, scorer().context), symbols
    )
    rare_positions = np.flatnonzero((vocab_indices < 0)[tokens.codes])
    rare_tokens = tokens.distinct.take(tokens.codes[rare_positions])
    columns = [
        tokens.counts,
        tokens.per_text((counts > 0)[tokens.codes]),
        tokens.per_text(np.log10(counts + SMOOTHING)[tokens.codes]),
        tokens.per_text(log_probs / np.log(10) - np.log10(masses)[symbols]),
        pa.ListArray.from_arrays(
            rare_positions.searchsorted(tokens.bounds), rare_tokens
        ),
    ]
    return pa.StructArray.from_arrays(columns, _SCORE_TYPE.names)
