"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from stallbook.catalog import SALES_WEEKLY
from stallbook.operators.graphs import find_ancestors, connected_components
from stallbook.operators.joins import as_of_join
from stallbook.operators.overlap import count_shared_items
from stallbook.operators.ranking import number_rows, running_total
from stallbook.queries.sellers import seller_networks
from stallbook.sources.snapshot import read_table
from tests.support import values


def reference_groups(member_lists):
    """Map each member to its connected component by merging overlapping lists."""
    groups = {}
    for members in member_lists:
        merged = set(members).union(*(groups.get(member, ()) for member in members))
        groups.update(dict.fromkeys(merged, merged))
    return groups


@pytest.mark.parametrize("shape", ["chain", "hub", "sparse"])
def test_connected_components_match_brute_force(spark, shape):
    rng = random.Random(5)
    edges = {
        "chain": list(pairwise(rng.sample(range(400), 400))),
        "hub": [(200, node) for node in range(400)] + [(500, 500)],
        "sparse": [(rng.randrange(400), rng.randrange(400)) for _ in range(250)],
    }[shape]
    result_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert values(result_df) == sorted(
        (node, min(group)) for node, group in reference_groups(edges).items()
    )


@pytest.mark.parametrize("snapshot_name", ["sample_snapshot", "awkward_snapshot"])
def test_seller_networks_match_brute_force(spark, request, snapshot_name):
    snapshot = request.getfixturevalue(snapshot_name)
    seller_lists = set(
        values(read_table(spark, snapshot, SALES_WEEKLY), "seller_ids")
    ) - {None}
    networks = reference_groups(
        set(seller_ids.split("|")) - {""} for seller_ids in seller_lists
    )
    assert values(seller_networks(spark, snapshot)) == sorted(
        (seller, min(network), len(network)) for seller, network in networks.items()
    )


def test_find_ancestors_handles_deep_hierarchies_and_cycles(spark):
    parents = {0: None, 100: 100, 101: 999, 102: 101, 300: 203}
    parents |= {node: node - 1 for node in range(1, 40)}
    parents |= {200 + step: 200 + (step + 1) % 11 for step in range(11)}
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents.keys() - path:
            path.append(parents[path[-1]])
        expected += [
            (node, ancestor, distance, ancestor == 0)
            for distance, ancestor in enumerate(path)
        ]
    nodes = [("us", *edge) for edge in parents.items()]
    result_df = find_ancestors(
        spark.createDataFrame(nodes, "m string, node int, parent int"), ["m"]
    )
    assert values(result_df, "node", "ancestor", "distance", "is_root") == sorted(
        expected
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_shared_item_counts_are_independent_of_block_size(spark, block_size):
    rng = random.Random(2)
    owners = {
        item: rng.sample(range(60), rng.choice([1, 2, 5, 45])) for item in range(30)
    }
    owners |= {item + 30: owners[item] for item in range(10)}
    rows = [("us", item, owner) for item, group in owners.items() for owner in group]
    expected = Counter(
        pair for group in owners.values() for pair in combinations(sorted(group), 2)
    )
    result_df = count_shared_items(
        spark.createDataFrame(rows, ["m", "item", "owner"]), ["m"], block_size
    )
    assert values(result_df.drop("m")) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_running_totals_are_independent_of_bucketing(spark):
    df = spark.range(200).selectExpr("id", "id % 3 AS g")
    result_df = running_total(
        df, ["g"], [F.desc("id")], F.col("id"), bucket=F.expr("-(id div 17)")
    )
    assert values(result_df, "id", "weight_before", "group_weight") == [
        (n, sum(range(n + 3, 200, 3)), sum(range(n % 3, 200, 3))) for n in range(200)
    ]


def test_rows_are_numbered_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows(
        spark.range(1000).selectExpr("id", "id % 2 AS g"), ["g"], ["id"], "n"
    )
    assert values(numbered_df, "id", "n") == [(n, n // 2 + 1) for n in range(1000)]


def test_as_of_join_preserves_nulls_and_ignores_future_versions(spark):
    df = spark.createDataFrame(
        [("a", 0), ("a", 1), ("a", 2), ("a", 9), ("b", 9)], ["k", "t"]
    )
    history_df = spark.createDataFrame(
        [("a", 1, "first"), ("a", 5, None)], ["k", "t", "name"]
    )
    actual = values(as_of_join(df, history_df, ["k"], "t"))
    assert [name for *_, name in actual] == [None, "first", "first", None, None]
