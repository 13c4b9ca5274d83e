"""Test shard assignment and the balance and stability of its lookup table."""

import re
from collections import Counter

import pytest
import xxhash

from stallbook.llm.queries import document_shards
from stallbook.llm.sharding import assign_shards, build_lookup_table
from tests.llm.corpora import make_edge_case_rows, make_documents_df, sample_rows
from tests.support import final_plan, values


def reference_shard(doc_id, lookup_table):
    digest = 42 if doc_id is None else xxhash.xxh64_intdigest(str(doc_id), 42)
    return lookup_table[(digest - (digest >> 63 << 64)) % len(lookup_table)]


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(range(64))
    assert set(Counter(lookup_table).values()) == {1024, 1025}
    assert lookup_table == build_lookup_table([*range(63, -1, -1), 5])


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {7})
    assert sum(old not in (new, 7) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, size", [([], 7), (range(8), 7), ([0], 9), ([0], 15_485_863)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_shard_assignment_depends_only_on_key(spark):
    rows = make_edge_case_rows()
    lookup_table = build_lookup_table([3, 10, 11], 101)
    docs_df = make_documents_df(spark, rows)
    sharded_df = assign_shards(docs_df, [3, 10, 11], table_size=101)
    assert sharded_df.columns == docs_df.columns
    expected = Counter(
        (doc_id, text, reference_shard(doc_id, lookup_table), "pos")
        for doc_id, text in rows
    )
    assert Counter(values(sharded_df, "doc_id", "text", "shard", "pos")) == expected


def test_shard_assignment_avoids_shuffles_and_python_udfs(spark):
    plan = final_plan(assign_shards(spark.range(10), range(4), key="id"))
    assert "BroadcastHashJoin" in plan and not re.search(
        "ShuffleQueryStage|Python|Arrow", plan
    )


def test_written_shards_contain_all_documents(spark, small_snapshot):
    lookup_table = build_lookup_table(range(64))
    expected = [
        (doc_id, reference_shard(doc_id, lookup_table))
        for doc_id, _ in sample_rows(small_snapshot)
    ]
    assert values(document_shards(spark, small_snapshot), "doc_id", "shard") == sorted(
        expected
    )
