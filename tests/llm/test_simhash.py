"""Test SimHash clusters against brute-force pairwise comparison."""

import random

import pytest
import xxhash

from stallbook.llm.queries import simhash_duplicates
from stallbook.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    cluster_by_simhash,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    reference_components,
    replace_random_words,
    make_documents_df,
    random_text,
    sample_rows,
    drop_null_ids,
)
from tests.support import values


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=4):
    return reference_components(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_clusters_near_duplicates_and_edge_case_texts(spark):
    long_text = random_text(1, 600)
    tied_bits_text = "a b c d e"
    texts = [
        long_text,
        long_text.upper(),
        *(replace_random_words(long_text, n, n) for n in range(30)),
        tied_bits_text,
        "la " * 70_000,
    ]
    rows = make_edge_case_rows(texts)
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in drop_null_ids(rows)
    }
    clusters = reference_groups(fingerprints)
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), clusters[doc_id])
        for doc_id, _ in drop_null_ids(rows)
    ]
    assert values(cluster_by_simhash(make_documents_df(spark, rows))) == sorted(
        expected
    )

    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and values(
        deduped_df, "doc_id"
    ) == sorted(set(clusters.values()))


@pytest.mark.parametrize(
    "distance, cell_variants", [(0, 10**6), (3, 10**6), (4, 60_000)]
)
def test_connected_components_match_hamming_distance_reference(
    spark, distance, cell_variants
):
    rng, fingerprints = random.Random(distance), [0, 2**64 - 1, 2**63]
    for _ in range(250):
        flipped_bits = rng.sample(
            range(rng.choice((50, 64))), rng.choice((1, 3, 4, 5, 5, 6))
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = dict(enumerate(set(fingerprints)))
    rows = [(node, to_signed_int64(value)) for node, value in fingerprints.items()]
    fingerprints_df = spark.createDataFrame(rows, "node bigint, fingerprint bigint")
    edges = {
        frozenset(edge)
        for edge in values(link_fingerprints(fingerprints_df, distance, cell_variants))
    }
    assert reference_components(
        fingerprints, lambda a, b: {a, b} in edges
    ) == reference_groups(fingerprints, distance)


def test_query_matches_reference_on_sample_data(spark, small_snapshot):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in sample_rows(small_snapshot)
    }
    clusters = reference_groups(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", clusters[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert values(simhash_duplicates(spark, small_snapshot)) == sorted(expected)
