"""Test embedding clusters against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa

from stallbook.llm import embedding_dedup
from stallbook.llm.embedding_dedup import cluster_embeddings
from tests.llm.corpora import CONFLICTING_COLUMNS, reference_components
from tests.support import values


def make_embeddings_df(spark, ids, vectors, element_type=pa.float32()):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
    }
    extra_columns = {
        name: pa.nulls(len(vectors), pa.int32()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_counts_each_link_once_across_cells_and_tiles(spark):
    rng = np.random.default_rng(0)
    dense_cluster = np.ones(6) + rng.normal(0, 0.25, (120, 6))
    vectors = np.vstack(
        [dense_cluster, dense_cluster[:3].repeat(20, axis=0), rng.normal(size=(100, 6))]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    adjacency = (
        normalize_vectors(vectors.astype(float))
        @ normalize_vectors(vectors.astype(float)).T
        >= 0.95
    )
    component_ids = reference_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]
    embeddings_df = make_embeddings_df(spark, range(len(vectors)), list(vectors))
    assert (
        values(cluster_embeddings(embeddings_df, cells_per_vector=12, block_vectors=30))
        == expected
    )


def test_dense_cluster_keeps_all_links_without_pairwise_comparison(spark, monkeypatch):
    def check_and_compare_tile(
        threshold, tile, original_compare=embedding_dedup._compare_tile
    ):
        assert tile["node"].to_numpy().max() >= 600
        return original_compare(threshold, tile)

    monkeypatch.setattr(embedding_dedup, "_compare_tile", check_and_compare_tile)
    rng = np.random.default_rng(2)
    noise_scales = np.repeat([0.1, 0.28, 1000], [600, 60, 1200])
    vectors = (1 + rng.normal(size=(1860, 64)) * noise_scales[:, None]).astype(
        np.float32
    )
    adjacency = (
        normalize_vectors(vectors.astype(float))
        @ normalize_vectors(vectors.astype(float)).T
        >= 0.95
    )
    clusters_df = cluster_embeddings(
        make_embeddings_df(spark, range(1860), list(vectors)), block_vectors=100
    )
    assert values(clusters_df, "vec_id", "n_links") == list(
        enumerate(adjacency.sum(axis=1) - 1)
    )


def test_recall_of_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(3000, 64)))
    orthogonal = rng.normal(size=(3000, 64))
    orthogonal = normalize_vectors(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.9501, 0.9499], 1500)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    clusters_df = cluster_embeddings(
        make_embeddings_df(spark, range(6000), list(vectors), pa.float64())
    )
    duplicates = values(clusters_df.filter("NOT kept"), "vec_id", "component_id")
    assert all(
        vec_id - 3000 == component_id < 1500 for vec_id, component_id in duplicates
    )
    assert len(duplicates) >= 0.99 * 1500


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [
        [1e300, 0.0],
        [1e-300, -0.0],
        [1.0, 0.0, 0.0],
        [0.0, 0.0, 2.0],
        [0.0, 0.0, 3.0],
    ]
    ids = [*range(17), 20, 20, None]
    duplicates = [[0.0, 1.0]] * 3
    clusters_df = cluster_embeddings(
        make_embeddings_df(spark, ids, invalid + valid + duplicates, pa.float64())
    )
    assert values(clusters_df.drop("kept")) == [
        *((n, 0, n) for n in range(12)),
        *[(12, 1, 12), (13, 1, 12), (14, 0, 14), (15, 1, 15), (16, 1, 15)],
        *[(20, 1, 20)] * 2,
    ]
