"""Test the pipeline end to end on a synthetic corpus with a case per stage, and on empty input."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stallbook.llm import queries
from stallbook.llm.inputs import read_input
from stallbook.scratch import save
from tests.llm.corpora import random_text, read, table
from tests.support import values

QUERIES = [
    queries.simhash_duplicates,
    queries.license_notices,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.repeated_substrings,
    queries.packed_pieces,
    queries.stored_token_ids,
    queries.benchmark_leaks,
    queries.embedding_duplicates,
    queries.document_shards,
    corpus_pipeline.run,
]


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    passage = random_text("passage", 60)
    item = random_text("item", 25)
    clean = {n: random_text(n) for n in range(100)} | {
        100: None,
        101: random_text(101, 40_000),
    }
    toxic = {
        n: f"{random_text(n, 38)} you stupid idiot, {random_text(-n - 500, 39)}"
        for n in range(200, 230)
    }
    duplicates = {300: clean[0].replace("a", "A"), 301: clean[101] + " more", 302: ""}
    overlapping = {n: f"{random_text(n, 200)}\n{passage}" for n in (400, 401)}
    contaminated = {500: f"{random_text(500)} {item}"}
    texts = clean | toxic | duplicates | overlapping | contaminated
    documents = table([*texts.items(), (1, clean[1]), (None, random_text("nameless"))])
    tables = {
        "documents": documents.append_column(
            "n_chars", pc.utf8_length(documents["text"])
        ),
        "labels": pa.table(
            {"doc_id": list(texts), "toxic": [int(n in toxic) for n in texts]}
        ),
        "benchmark": pa.table({"item_id": [1], "text": [item]}),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")

    docs_df = read_input(spark, str(tmp_path), "documents")
    remaining_ids = {*texts, None}
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filter_stages, [toxic, [*duplicates, None], [], contaminated], strict=True
    ):
        docs_df = save(stage(spark, docs_df, str(tmp_path)))
        remaining_ids = remaining_ids - set(removed_ids)
        assert docs_df.columns == tables["documents"].column_names
        assert set(values(docs_df, "doc_id")) == remaining_ids

    expected_texts = clean | {n: random_text(n, 200) for n in overlapping}
    expected = [
        (n, text, text and len(text), "row") for n, text in expected_texts.items()
    ]
    assert values(docs_df, "doc_id", "text", "n_chars", "row") == expected
    assert set(values(pack(spark, docs_df, str(tmp_path)), "explode(doc_ids)")) == set(
        expected_texts
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(spark, small_snapshot, tmp_path, query):
    for name in ("documents", "labels", "benchmark", "embeddings"):
        pq.write_table(
            read(small_snapshot, name).slice(0, 0), tmp_path / f"{name}.parquet"
        )
    assert query(spark, str(tmp_path)).collect() == []
