"""Tests for token IDs, token files and sequence packing, using whole-text tokenization as reference."""

import io
import math
import os
import random
import zlib
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stallbook.llm.cutting_stock import solve_cutting_stock, solve_relaxation
from stallbook.llm.elias_fano import EliasFano
from stallbook.llm.inputs import load_training_encoder
from stallbook.llm.packing import assemble_sequences, split_documents, pack_pieces
from stallbook.llm.queries import packed_pieces, stored_token_ids
from stallbook.llm.token_files import ShardReader, read_token_files, write_token_files
from stallbook.llm.token_ids import Encoder
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    random_text,
    sample_rows,
    drop_null_ids,
)
from tests.support import values


def reference_token_ids(rows, encoder):
    """Return (doc_id, token IDs as uint32 bytes) pairs, sorted by document ID."""
    tokenizer = Tokenizer.from_file(encoder.path)
    encoded = (
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False))
        for doc_id, text in drop_null_ids(rows)
    )
    return sorted(
        (doc_id, np.array([*encoding.ids, encoder.end_id], "<u4").tobytes())
        for doc_id, encoding in encoded
    )


def with_start_offsets(documents):
    starts = accumulate((len(ids) // 4 for _, ids in documents), initial=0)
    return [
        (doc_id, start, len(ids) // 4, ids)
        for (doc_id, ids), start in zip(documents, starts)
    ]


@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), min_size=1, max_size=700
    )
)
def test_elias_fano_round_trip(numbers):
    sorted_numbers = np.array(sorted(numbers), np.int64)
    encoded = EliasFano.read(io.BytesIO(EliasFano.encode(sorted_numbers).to_bytes()))
    assert list(encoded.take(np.arange(len(sorted_numbers))[::-1])) == list(
        sorted_numbers[::-1]
    )


def test_elias_fano_size_is_near_optimal_with_large_gap():
    gaps = np.random.default_rng(0).integers(1, 2000, 50_000)
    gaps[777] = 10_000_000
    encoded = EliasFano.encode(np.cumsum(gaps))
    assert 8 * len(encoded.to_bytes()) / len(gaps) < 3.4 + math.log2(gaps.mean())
    assert (encoded.take(np.arange(len(gaps))) == np.cumsum(gaps)).all()


@pytest.mark.parametrize("by_word", [True, False])
def test_token_files_match_whole_text_tokenization(spark, tmp_path, by_word):
    byte_encoder = Encoder(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 70_000
    )
    encoder = load_training_encoder() if by_word else byte_encoder
    rng = random.Random(0)
    symbols = [*"aZ9'.\t\n  ́ Σ🙂", "'s", "'LL", "<|endoftext|>"]
    random_texts = ["".join(rng.choices(symbols, k=40)) for _ in range(1500)]
    characters = [*map(chr, range(0x530)), *" .,;:!?" * 100]
    random_texts += ["".join(rng.choices(characters, k=200)) for _ in range(300)]
    rows = make_edge_case_rows(
        [*random_texts, " ".join(f"w{n}" for n in range(25_000))]
    )
    location = str(tmp_path / "corpus [1]")
    write_token_files(
        make_documents_df(spark, rows), encoder, location, shard_tokens=80_000
    )
    Path(location, "0000000-0000-abandoned.ids").write_bytes(b"left by a lost task")

    expected = with_start_offsets(reference_token_ids(rows, encoder))
    assert values(read_token_files(spark, location)) == expected
    first_index, *other_indexes = sorted(Path(location).glob("*.idx"))
    with ShardReader(f"file:{location}", first_index.stem) as shard:
        assert (
            other_indexes and shard.ids(5, 6).astype("<u4").tobytes() == expected[5][3]
        )


def test_stored_token_ids_query_matches_reference(spark, small_snapshot):
    documents = with_start_offsets(
        reference_token_ids(sample_rows(small_snapshot), load_training_encoder())
    )
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in documents]
    assert values(stored_token_ids(spark, small_snapshot)) == expected


def test_lp_relaxation_matches_textbook_solution():
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    patterns, bins = solve_relaxation(sizes, demand, 100, tolerance=0, spare_bins=0)
    assert bins.sum() == pytest.approx(452.25) and bins @ patterns == pytest.approx(
        demand
    )


def test_plan_is_near_optimal_on_first_fit_decreasing_worst_case():
    plan = solve_cutting_stock(
        np.array([51, 27, 26, 23]), np.array([6, 6, 6, 12]) * 10**9, 100
    )
    assert sum(bins for _, bins in plan) <= 9 * 10**9 + 4


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**10)))
def test_plan_packs_every_item_exactly_once(histogram):
    sizes, demand = np.array(list(histogram.items()), np.int64).reshape(-1, 2).T
    plan = solve_cutting_stock(sizes, demand, 40)
    assert np.all(sum(pattern * bins for pattern, bins in plan) == demand)
    assert all(0 < pattern @ sizes <= 40 and bins > 0 for pattern, bins in plan)


@pytest.mark.parametrize("size", [64, 1001])
def test_sequences_unpack_to_original_documents(spark, size):
    encoder = load_training_encoder()
    rng = random.Random(size)
    boundary_texts = [
        "a " * (words - 1) for words in (size - 1, size, size + 1, 2 * size)
    ]
    rows = make_edge_case_rows(
        [
            *boundary_texts,
            *(random_text(n, rng.randrange(size // 2)) for n in range(150)),
        ]
    )
    pieces_df = split_documents(make_documents_df(spark, rows), encoder, size)
    pieces_df = pieces_df.withColumns(
        {name: pieces_df["length"] for name in ("offset", "row", "piece")}
    )
    sequences = assemble_sequences(pack_pieces(pieces_df, size), size).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))

    unpacked = []
    for row in sequences:
        assert row.ids[4 * row.n_tokens :] == bytes(4 * (size - row.n_tokens))
        stream = io.BytesIO(row.ids)
        unpacked += zip(
            row.doc_ids, row.starts, (stream.read(4 * n) for n in row.lengths)
        )
    assert sorted(unpacked) == sorted(
        (doc_id, start, ids[4 * start : 4 * (start + size)])
        for doc_id, ids in reference_token_ids(rows, encoder)
        for start in range(0, len(ids) // 4, size)
    )


def test_packed_pieces_are_contiguous_with_little_padding(spark, sample_snapshot):
    ids_by_doc = dict(
        reference_token_ids(sample_rows(sample_snapshot), load_training_encoder())
    )
    pieces = (
        packed_pieces(spark, sample_snapshot).orderBy("sequence_id", "offset").collect()
    )
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        offset = 0
        for piece in sequence:
            token_bytes = ids_by_doc[piece.doc_id]
            assert (piece.offset, piece.doc_tokens) == (offset, len(token_bytes) // 4)
            assert piece.ids_crc32 == zlib.crc32(
                token_bytes[4 * piece.start :][: 4 * piece.length]
            )
            offset += piece.length
        assert offset <= 4096
    total_tokens = sum(piece.length for piece in pieces)
    assert (
        total_tokens
        == sum(map(len, ids_by_doc.values())) // 4
        > 0.985 * 4096 * (pieces[-1].sequence_id + 1)
    )
