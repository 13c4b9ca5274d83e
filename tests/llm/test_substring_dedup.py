"""Test substring deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter

import pytest

from stallbook.llm import passages
from stallbook.llm.queries import repeated_substrings
from stallbook.llm.statements import REPEATED_SUBSTRINGS_SQL
from stallbook.llm.substring_dedup import find_repeats, remove_repeats
from stallbook.llm.texts import hash_words, word_spans
from tests.llm.corpora import (
    make_edge_case_rows,
    replace_random_words,
    make_documents_df,
    random_text,
    run_sql,
    drop_null_ids,
)
from tests.support import assert_same_result, final_plan, values


def reference_repeats(rows, window_size):
    docs = [
        (doc_id, (text or "").encode().split()) for doc_id, text in drop_null_ids(rows)
    ]
    windows = [
        [tuple(w[i : i + window_size]) for i in range(len(w) - window_size + 1)]
        for _, w in docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, words), doc_windows in zip(docs, windows):
        removed_indices = {
            i + n
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for n in range(window_size)
        }
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def assert_matches_reference(spark, rows, window_size, **limits):
    result_rows = find_repeats(
        make_documents_df(spark, rows), window_size, **limits
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, (r.text or "").encode().split())
        for r in result_rows
    ]
    assert sorted(actual) == sorted(reference_repeats(rows, window_size))
    assert all(
        sum(span.stop - span.start for span in r.spans) == r.n_removed
        for r in result_rows
    )


def test_word_hashes_match_only_for_equal_words():
    paddings = [b"x" * length for length in range(40)]
    words = [
        prefix + marker + suffix
        for prefix in paddings
        for marker in (b"y", b"\0")
        for suffix in paddings
    ]
    text = b" ".join(words) + b"\r\n" + b"\t".join(words[::-1])
    hashes = list(hash_words(text, *word_spans(text)))
    assert hashes == hashes[::-1] and len(set(hashes)) == len(words)


def test_handles_duplicates_overlaps_and_edge_cases_across_shards_and_automata(spark):
    prefix = random_text("a", 40)
    suffix = random_text("z", 40)
    long_text = random_text(0, 3000)
    oversized_word = "m" * 900_000
    texts = [
        *(
            f"{random_text(n)} {random_text('just short', 34)} {random_text(-n)}"
            for n in (1, 2)
        ),
        *(
            f"{random_text(n)}\n{random_text('just long', 35)}\t {random_text(-n)}"
            for n in (3, 4)
        ),
        *(f"{prefix} {random_text(seed, 90)} {suffix}" for seed in (5, 5, 6)),
        *(replace_random_words(random_text(7, 300), n, 3) for n in range(40)),
        *(f"{random_text(n)} {prefix} {oversized_word} {suffix}" for n in (8, 9)),
        f"{random_text(10, 50)} between {random_text(10, 50)}",
        f"{random_text(11)} {'ho ' * 36}{random_text(12)}",
        f"{random_text(13)} {'hum ' * 35}{random_text(14)}",
        "tick tock " * 500,
        long_text,
        long_text.replace(" ", "\n"),
        long_text.upper(),
    ]
    assert_matches_reference(
        spark, make_edge_case_rows(texts), 35, shard_bytes=20_000, automaton_bytes=5_000
    )


@pytest.mark.parametrize(
    "size, gathered_rows", [(2, 1000), (7, 1000), (12, 1000), (12, 0)]
)
def test_handles_heavy_branching_with_two_word_vocabulary(
    spark, monkeypatch, size, gathered_rows
):
    monkeypatch.setattr(passages, "GATHERED_ROWS", gathered_rows)
    rng = random.Random(size)
    texts = [
        " ".join(rng.choices("ab", k=rng.randrange(4 * size))) for _ in range(8 * size)
    ]
    assert_matches_reference(spark, list(enumerate(texts)), size, shard_bytes=500)


def test_remove_repeats_preserves_whitespace_and_columns(spark):
    rows = [
        (1, " a\tb x y z\nc  d "),
        (2, "e\n x  y z "),
        (3, "x y z"),
        (4, " f  g\n"),
        (5, None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = remove_repeats(docs_df, 3)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, " a\tb c  d "), (2, "e"), (4, " f  g\n"), (5, None)]
    assert values(deduped_df, "doc_id", "text", "shard") == [
        (*row, "shard") for row in expected
    ]


def test_query_matches_reference_sql_and_shuffles_texts_once(spark, small_snapshot):
    result_df = repeated_substrings(spark, small_snapshot)
    assert_same_result(result_df, run_sql(small_snapshot, REPEATED_SUBSTRINGS_SQL))
    assert final_plan(result_df).count("ReusedExchange [shard") == 3
