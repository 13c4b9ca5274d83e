"""Train a toxicity classifier on labelled documents, and use it to score and filter texts.

A lexicon of words and stems is learned first, and boosted trees then combine its term densities
with the other features. To avoid target leakage, the trees are trained on out-of-fold features:
each fold has its own lexicon variant, learned from the other folds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.basics import ColumnOrName
from stallbook.llm.arrays import mix64, find_runs
from stallbook.llm.boosting import CalibratedTrees
from stallbook.llm.texts import (
    EncodedWords,
    as_bytes,
    select_docs_with_id,
    split_batches,
    map_texts,
)
from stallbook.llm.toxicity_features import (
    STRENGTH_LEVELS,
    Lexicon,
    build_feature_matrix,
    normalize_words,
    extract_terms,
)
from stallbook.scratch import staged

# The classifier is fitted on at most this many labelled rows, and keeps at most this many terms.
MAX_TRAINING_ROWS, MAX_TERMS = 30_000, 50_000
DEFAULT_THRESHOLD = 0.3

_FOLDS, _TERM_BYTES = 5, 64

# A stem is counted once per distinct word that has it in a document, up to a per-document cap.
# Pseudo-counts smooth each term's toxic rate towards the overall rate.
_SIGHTINGS_PER_DOCUMENT, _PRIOR_SIGHTINGS = 8, 3

_SIGNATURES, _SIGNATURE_WORDS = 6, 6
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(_FOLDS) for label in ("clean", "toxic")
]


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining the lexicon learned from all folds with boosted trees."""

    lexicon: Lexicon
    trees: CalibratedTrees

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is toxic. Null is scored as empty text."""

        def score_batch(texts: pa.Array) -> pa.Array:
            matrix = build_feature_matrix(
                texts, self.lexicon, np.zeros(len(texts), np.intp)
            )
            return pa.array(self.trees.probabilities(matrix))

        return map_texts(text, score_batch, pa.float64())


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model on the `docs` whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Samples up to `max_training_rows` ids, taking those with the smallest hashes. Null labels are
    ignored, and conflicting labels resolve to 1. With no training examples, every text scores 0.
    """
    with (
        staged(_sample_labelled_docs(docs, labels, max_training_rows)) as (sample, _),
        staged(_deduplicate_sample(sample), rate=F.avg("toxic")) as (examples, metrics),
    ):
        lexicon = _learn_lexicon(examples, metrics["rate"] or 0.0)
        schema = "doc_id bigint, toxic int, fold int, features array<double>"
        table = (
            examples.mapInArrow(partial(_extract_features, lexicon), schema)
            .toArrow()
            .sort_by("doc_id")
        )
    values = table["features"].combine_chunks().flatten().to_numpy()
    matrix = values.reshape(len(table), len(values) // max(len(table), 1))
    trees = CalibratedTrees.fit(
        matrix, table["toxic"].to_numpy(), table["fold"].to_numpy()
    )
    return ToxicityModel(Lexicon(lexicon.terms, lexicon.strengths[:, _FOLDS:]), trees)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `score` and `predicted` (1 if `score >= threshold`, else 0).

    Scores depend only on the text. Duplicate rows are kept, and rows with a null id are dropped.
    """
    scored = select_docs_with_id(docs).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.filter(model.score("text") < threshold)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    docs = select_docs_with_id(docs)
    toxic = F.col("toxic").cast("int")
    sampled_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
        .join(docs, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    derived_columns = {
        "fold": F.pmod(F.hash("doc_id"), _FOLDS),
        "signatures": map_texts("text", _signatures, pa.list_(pa.int64())),
        "row": F.struct("doc_id", F.monotonically_increasing_id().alias("number")),
    }
    return docs.join(F.broadcast(sampled_labels), "doc_id").withColumns(derived_columns)


def _signatures(texts: pa.Array) -> pa.Array:
    """Compute MinHash signatures of each text's words. Near-duplicates are likely to share one."""
    seeds = mix64(np.arange(1, _SIGNATURES + 1, dtype=np.uint64))[:, None]
    signatures = []
    for text in as_bytes(texts):
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, set(text.split())), np.uint64
        )
        min_hashes = np.sort(mix64(word_hashes ^ seeds))[:, :_SIGNATURE_WORDS]
        signatures.append(min_hashes.sum(axis=1).view(np.int64))
    return pa.array(signatures)


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label, keeping rows that are first for all their signatures.

    Otherwise every rare word in a heavily duplicated toxic text would be learned as toxic.
    """
    first_rows = (
        sample.select("row", "toxic", F.posexplode("signatures"))
        .groupBy("toxic", "pos", "col")
        .agg(F.min("row").alias("row"))
        .groupBy("row")
        .count()
        .filter(F.col("count") == _SIGNATURES)
    )
    deduplicated = sample.join(F.broadcast(first_rows), "row", "left_semi")
    return deduplicated.select("doc_id", "toxic", "fold", "text")


def _learn_lexicon(examples: DataFrame, toxic_rate: float) -> Lexicon:
    """Learn one out-of-fold lexicon variant per fold, plus a final variant from all folds."""

    def strength(folds: Iterable[int]) -> Column:
        toxic, clean = (
            reduce(add, (F.sum(f"{label}_{fold}") for fold in folds))
            for label in ("toxic", "clean")
        )
        smoothed_rate = (toxic + _PRIOR_SIGHTINGS * toxic_rate) / (
            toxic + clean + _PRIOR_SIGHTINGS
        )
        excess_rate = F.try_divide(smoothed_rate - toxic_rate, F.lit(1 - toxic_rate))
        return F.greatest(F.when(toxic > 1, excess_rate), F.lit(0)).cast("float")

    all_folds = set(range(_FOLDS))
    variants = F.array(
        *(strength(all_folds - {fold}) for fold in range(_FOLDS)), strength(all_folds)
    )
    schema = ", ".join(["term string", *(f"{name} int" for name in _COUNT_COLUMNS)])
    top_terms = (
        examples.mapInArrow(_count_terms, schema)
        .filter(F.octet_length("term") <= _TERM_BYTES)
        .groupBy("term")
        .agg(variants.alias("strengths"))
        .filter(F.array_max("strengths") >= STRENGTH_LEVELS[0])
        .orderBy(F.desc(F.array_max("strengths")), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )
    terms, strengths = (column.combine_chunks() for column in top_terms.columns)
    return Lexicon(terms, strengths.flatten().to_numpy().reshape(-1, _FOLDS + 1))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term's occurrences in the clean and toxic documents of each fold."""
    for batch in split_batches(batches):
        words = EncodedWords.split(batch["text"])
        n_cols = len(_COUNT_COLUMNS)
        col_idx = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        codes, doc_idx, _ = _count_pairs(words.codes, words.owners)
        terms = extract_terms(normalize_words(words.distinct)).dictionary_encode()
        term_codes = terms.indices.to_numpy().reshape(-1, len(words.distinct))
        codes, doc_idx, distinct_word_counts = _count_pairs(
            term_codes[:, codes], doc_idx
        )
        counts = np.minimum(distinct_word_counts, _SIGHTINGS_PER_DOCUMENT)
        sums = np.bincount(
            codes * n_cols + col_idx[doc_idx], counts, len(terms.dictionary) * n_cols
        )
        columns = sums.astype(np.int32).reshape(-1, n_cols).T
        yield pa.record_batch([terms.dictionary, *columns], ["term", *_COUNT_COLUMNS])


def _count_pairs(codes: np.ndarray, doc_idx: np.ndarray) -> tuple[np.ndarray, ...]:
    pairs = np.sort((codes.astype(np.int64) << 32) + doc_idx, axis=None)
    run_starts, counts = find_runs(pairs)
    return pairs[run_starts] >> 32, pairs[run_starts] & 0xFFFFFFFF, counts


def _extract_features(
    lexicon: Lexicon, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        matrix = build_feature_matrix(batch["text"], lexicon, batch["fold"].to_numpy())
        yield batch.drop_columns("text").append_column(
            "features", pa.array(list(matrix))
        )
