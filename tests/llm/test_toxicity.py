"""Tests for the toxicity classifier, using synthetic toxic texts and held-out labels."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stallbook.llm.boosting import BoostedTrees, fit_isotonic_curve
from stallbook.llm.inputs import read_input
from stallbook.llm.queries import toxicity_scores
from stallbook.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from stallbook.llm.toxicity_features import Lexicon, features
from tests.llm.corpora import (
    make_edge_case_rows,
    replace_random_words,
    make_documents_df,
    random_text,
    drop_null_ids,
)
from tests.support import values


def rude(seed):
    suffixes = random.Random(seed).choices(["ig", "ung", "er", "el", "os"], k=3)
    return " ".join(
        f"{random_text((seed + 1) * 10 + n, 25)} zorgl{suffix},"
        for n, suffix in enumerate(suffixes)
    )


def test_features_match_hand_computed_values():
    texts = pa.array(["YOU are an 1d10t!", "", "you", "moron a b c d e you zorglub"])
    lexicon = Lexicon(pa.array(["zorgl"]), np.array([[0.85]], np.float32))
    actual = {
        name: list(column)
        for name, column in features(texts, lexicon, np.zeros(4, int)).items()
    }
    assert actual["insult_density"] == [1 / 4, 0, 0, 1 / 8]
    assert actual["learned_density_0.8"] == [0, 0, 0, 1 / 8]
    assert actual["addressed_density"] == [1 / 4, 0, 0, 1 / 8]
    assert actual["worst_passage"] == [1, 0, 0, 2]
    for name in (
        "capitals_rate",
        "exclamation_rate",
        "obfuscation_rate",
        "obfuscated_density",
    ):
        assert actual[name] == [1 / 4, 0, 0, 0]


def test_isotonic_curve_pools_adjacent_violators():
    curve = fit_isotonic_curve(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert list(np.interp([0, 1, 2, 4, 4.5, 9], *curve)) == [0, 0, 0.5, 0.5, 0.75, 1]


def test_boosted_trees_learn_monotonic_interaction():
    feature_matrix = np.random.default_rng(0).random((3000, 4))
    labels = (
        (feature_matrix[:, 0] > 0.3) & (feature_matrix[:, 2] > 0.6)
        | (feature_matrix[:, 3] > 0.9)
    ).astype(int)
    trees = BoostedTrees.fit(feature_matrix[:2000], labels[:2000])
    assert ((trees.margins(feature_matrix[2000:]) > 0) == labels[2000:]).mean() > 0.97


def test_learns_new_stem_without_overfitting_to_near_duplicates(spark):
    near_duplicates = [
        replace_random_words(f"{rude(0)} harmless", n) for n in range(60)
    ]
    texts = [
        *map(rude, range(1, 31)),
        *near_duplicates,
        *(random_text(-n, 78) for n in range(1000, 1200)),
    ]
    rows = make_edge_case_rows(texts)
    labels = [(doc_id, int("zorgl" in (text or ""))) for doc_id, text in rows]
    labels += [labels[0], (rows[-5][0], None), (5, 1)]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int").withColumn(
        "text", F.lit("")
    )
    docs_df = make_documents_df(spark, rows)
    model = train_toxicity(docs_df, labels)
    assert "harmless " not in model.lexicon.terms.to_pylist()

    scored = score_toxicity(docs_df, model).collect()
    assert sorted(row.doc_id for row in scored) == sorted(
        doc_id for doc_id, _ in drop_null_ids(rows)
    )
    assert all(0 <= row.score <= 1 for row in scored)
    unseen_texts = [
        rude(99).replace("zorgl", "Z0rglam"),
        f"{random_text(5000)} harmless",
        None,
        "",
    ]
    filtered_df = drop_toxic(make_documents_df(spark, enumerate(unseen_texts)), model)
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        1,
        2,
        3,
    ]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs_df = make_documents_df(spark, [(1, rude(1)), (2, None)])
    model = train_toxicity(
        docs_df, spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    assert values(score_toxicity(docs_df, model)) == [(1, 0.0, 0), (2, 0.0, 0)]


def test_held_out_recall_and_false_positive_rate(spark, sample_snapshot):
    labels_df = read_input(spark, sample_snapshot, "labels")
    held_out_df = (
        toxicity_scores(spark, sample_snapshot)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.8 and positive_rate_by_label[0] <= 0.03
