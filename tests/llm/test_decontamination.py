"""Test the filtered contamination search against brute-force alignment of all probes and texts."""

import random
import re
from itertools import chain

import numpy as np
import pytest

from stallbook.llm import decontamination
from stallbook.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from stallbook.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    random_text,
    read,
    sample_rows,
    drop_null_ids,
)
from tests.support import final_plan, values


def normalized(text):
    return " ".join((text or "").lower().split())


def edit_distances_by_end(probe, text):
    code_points = np.array(list(map(ord, text)), int)
    offsets = np.arange(len(text) + 1)
    cost = np.zeros(len(text) + 1, int)
    for row, char in enumerate(probe, 1):
        cost = np.append(
            row, np.minimum(cost[1:] + 1, cost[:-1] + (code_points != ord(char)))
        )
        cost = np.minimum.accumulate(cost - offsets) + offsets
    return cost


def min_edit_distance(probe, text):
    return edit_distances_by_end(probe, text).min()


def corrupt_text(text, num_edits, rng):
    """Apply random character insertions, deletions or substitutions."""
    edit_ops = rng.choice(
        [[(0, "#")], [(1, "")], [(1, "#")], [(0, "#"), (1, ""), (1, "#")]]
    )
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(edit_ops)
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def make_items_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_finds_exactly_the_matches_within_edit_budget(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_PROBES", 6)
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 300)
    rng, config = random.Random(1), MatchConfig()
    texts = [
        random_text(1, 60),
        random_text(2, 20),
        random_text(3, 10),
        random_text(4, 6),
        "ha" * 40,
    ]
    items = [*enumerate(texts), (0, texts[0]), (7, None), (8, ""), (9, "one")]
    corrupted = [
        corrupt_text(text, edits, rng) for text in texts for edits in range(16)
    ]
    corrupted += [
        re.sub("(.{8}).", r"\1#", texts[0][:100], count=edits) for edits in (10, 11)
    ]
    padded = [
        f"{random_text(n, n % 3 * 5)} {text} {random_text(-n, n % 2)}"
        for n, text in enumerate(corrupted)
    ]
    halves = [texts[1][:50], texts[1][50:]]
    rows = make_edge_case_rows(
        [*padded, *halves, texts[0][70:230].upper().replace(" ", "\n  ")]
    )

    expected = [
        (doc_id, item_id, start, edits)
        for doc_id, text in drop_null_ids(rows)
        for item_id, item in set(items)
        for start, probe in config.probes(normalized(item))
        if (edits := min_edit_distance(probe, normalized(text)))
        <= config.budget(np.int64(len(probe)))
    ]
    result_rows = find_contamination(
        make_documents_df(spark, rows, 1), make_items_df(spark, items)
    ).collect()
    assert sorted(
        (r.doc_id, *leak[:3]) for r in result_rows for leak in r.leaks
    ) == sorted(expected)
    assert {edits for *_, edits in expected} == set(range(11))
    assert sorted(r.doc_id for r in result_rows) == sorted(
        doc_id for doc_id, _ in drop_null_ids(rows)
    )


@pytest.mark.parametrize("quote", [r"(?=(.{100}))", r"\b(?=(\w+( \w+){12}))"])
def test_finds_quotes_at_any_item_offset(spark, quote):
    item = random_text("item", 220)
    quotes = [(match.start(), match[1]) for match in re.finditer(quote, item)]
    rows = [
        (start, f"{random_text(start, 5)} {text} {random_text(-start, 5)}")
        for start, text in quotes
    ]
    short_quote = " ".join(item.split()[3:13])
    docs_df = make_documents_df(spark, [*rows, (-1, short_quote)])
    items_df = make_items_df(spark, [(1, item)])
    assert values(drop_contaminated(docs_df, items_df), "doc_id") == [-1]
    result_rows = find_contamination(docs_df, items_df).collect()
    exact_matches = {
        (r.doc_id, leak.item_start)
        for r in result_rows
        for leak in r.leaks
        if not leak.edits
    }
    assert exact_matches >= {(start, start) for start, _ in quotes}


@pytest.mark.parametrize(
    "width, gram_chars, budget", [(100, 8, 10), (31, 4, 3), (20, 8, 0)]
)
def test_leaks_match_brute_force_alignment_at_every_offset(
    spark, width, gram_chars, budget
):
    rng = random.Random(width)
    item = random_text("item", 220)[: 5 * width + 20] + "."
    items = [(1, item), (1, item[: 2 * width] + "?")]
    starts = [0, 4 * width - 5, *(rng.randrange(4 * width) for _ in range(10))]
    quotes = [item[start : start + width * 5 // 4] for start in starts]
    texts = [
        corrupt_text(quote, n % (budget + 2), rng) for n, quote in enumerate(quotes)
    ]
    windows = {
        (n, text[n : n + width])
        for _, text in items
        for n in range(len(text) - width + 1)
    }
    phrases = (re.finditer(r"(?<!\S)(?=(\S+( \S+){12}))", text) for _, text in items)
    windows |= {
        (match.start(), match[1]) for match in chain(*phrases) if len(match[1]) < width
    }
    expected = {
        (doc_id, 1, start, distances.min(), distances.argmin(), len(window))
        for doc_id, text in enumerate(texts)
        for start, window in windows
        if (distances := edit_distances_by_end(window, normalized(text))).min()
        <= min(len(window) // 10, (len(window) + 1) // gram_chars - 2)
    }
    docs_df = make_documents_df(spark, enumerate(texts), 1)
    config = MatchConfig(width, gram_chars=gram_chars)
    result_rows = find_contamination(
        docs_df, make_items_df(spark, items), config
    ).collect()
    assert sorted((r.doc_id, *leak) for r in result_rows for leak in r.leaks) == sorted(
        expected
    )
    assert {edits for *_, edits, _, _ in expected} == set(range(budget + 1))


@pytest.mark.parametrize(
    "items, kept", [([], [1, 2, 3]), ([(None, random_text(1))], [2, 3])]
)
def test_drops_only_contaminated_rows_with_leak_at_end_of_long_text(spark, items, kept):
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{random_text(0, 300_000)} {random_text(1)}"),
            (2, random_text(2)),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, make_items_df(spark, items))
    assert clean_df.columns == docs_df.columns and values(clean_df, "doc_id") == kept


def test_broadcasts_large_benchmark_one_block_at_a_time(spark, monkeypatch):
    items_df = make_items_df(spark, [(n, random_text(n, 30)) for n in range(1, 5)])
    contaminated = [
        random_text(1, 30),
        random_text(1, 30),
        f"{random_text(2, 30)} {random_text(3, 30)}",
        random_text(4, 30),
    ]
    docs_df = make_documents_df(
        spark, make_edge_case_rows([*contaminated, random_text(5, 30)])
    )

    def collect_results():
        operators = find_contamination, drop_contaminated
        return [
            sorted(operator(docs_df, items_df).collect(), key=repr)
            for operator in operators
        ]

    def check_and_broadcast(block, config):
        assert not any(previous._jbroadcast.isValid() for previous in broadcasts)
        broadcasts.append(original_broadcast(block, config))
        return broadcasts[-1]

    result_rows, clean_rows = collect_results()
    broadcasts = []
    original_broadcast = decontamination._broadcast_index
    monkeypatch.setattr(decontamination, "BLOCK_PROBES", 5)
    monkeypatch.setattr(decontamination, "_broadcast_index", check_and_broadcast)
    assert collect_results() == [result_rows, clean_rows] and len(broadcasts) >= 4
    assert clean_rows and not {row.text for row in clean_rows} & set(contaminated)


def test_query_flags_documents_quoting_benchmark_items(spark, sample_snapshot):
    items = list(
        map(normalized, read(sample_snapshot, "benchmark")["text"].to_pylist())
    )
    texts = {doc_id: normalized(text) for doc_id, text in sample_rows(sample_snapshot)}
    result_df = benchmark_leaks(spark, sample_snapshot)
    flagged_ids = set(values(result_df.filter("contaminated"), "doc_id"))
    assert (
        flagged_ids
        >= {n for n, text in texts.items() if any(item in text for item in items)}
        != set()
    )
    assert all(
        any(item[:30] in texts[n] or item[-30:] in texts[n] for item in items)
        for n in flagged_ids
    )
    assert "Exchange" not in final_plan(result_df)
