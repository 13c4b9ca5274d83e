"""Detect benchmark contamination in documents using approximate string matching.

A *probe* starts at every character of a benchmark item. By the q-gram lemma, text within `k` edits
of a probe of `n` characters shares at least `n + 1 - q * (k + 1)` of its q-grams, on `k + 1`
adjacent diagonals of the alignment matrix. Hits are counted in every such band, and only bands that
reach the threshold are aligned (Rasmussen et al., "Efficient q-gram filters", 2006).

Adjacent probes share that work. Hits are counted per item *segment* (the `stretch` column), which
includes the hits of all its probes. The probes in a group are then aligned individually only if
their common substring, the *core*, is within `k` edits. Neither filter causes false negatives.

Texts are lowercased and runs of whitespace are collapsed to one space before comparison.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook import storage
from stallbook.llm.arrays import concat_ranges, find_runs
from stallbook.llm.texts import as_bytes, select_docs_with_id, map_texts
from stallbook.operators.joins import lookup_join
from stallbook.scratch import new_location, save

# Items are indexed and broadcast in blocks of about `BLOCK_PROBES * probe_chars` characters.
BLOCK_PROBES = 25_000

LEAK_TYPE = pa.struct(
    dict.fromkeys(["item_id", "item_start", "edits", "end", "length"], pa.int64())
)

_CHUNK_BYTES = 1 << 20
_HITS_AT_ONCE = 1 << 20
_BANDS_AT_ONCE = 4096
_HASH_BASE = np.uint32(0x9E3779B1)
_DIAGONAL_BITS = 36

# Window sizes, in characters, for bucketing probes into segments and groups by start offset.
_STRETCH_STARTS, _GROUP_STARTS = 400, 25

# Invalid code point used to mask positions outside a text.
_SENTINEL = 0xFFFFFFFF


@dataclass(frozen=True)
class MatchConfig:
    """Match settings. A leak is a probe found with at most `error_rate` edits per character.

    Every substring of `probe_chars` characters is a probe, as is a whole item shorter than that.
    So is every run of `probe_words` words that is shorter still. Text under `least_chars` is too
    common to indicate a leak. The edit budget of a short probe is capped so that the q-gram lemma
    guarantees `gram_chars` hits.
    """

    probe_chars: int = 100
    least_chars: int = 20
    gram_chars: int = 8
    error_rate: float = 0.1
    probe_words: int = 13

    def __post_init__(self) -> None:
        if not 2 <= 2 * self.gram_chars <= self.least_chars <= self.probe_chars:
            raise ValueError(
                "the shortest item must hold two q-grams and fit into a probe"
            )
        if self.probe_words < 1:
            raise ValueError("a probe must hold a word")

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each probe length."""
        by_rate = np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)
        return np.minimum(by_rate, (lengths + 1) // self.gram_chars - 2)

    def probes(self, item: str) -> Iterator[tuple[int, str]]:
        """Yield all (start offset, probe) pairs of a normalized item, ordered by offset."""
        width = min(len(item), self.probe_chars)
        char_windows = (
            (start, start + width) for start in range(len(item) - width + 1)
        )
        word_spans = [word.span() for word in re.finditer("[^ ]+", item)]
        endpoints = zip(word_spans, word_spans[self.probe_words - 1 :])
        word_windows = (
            (start, stop) for (start, _), (_, stop) in endpoints if stop - start < width
        )
        for start, stop in heapq.merge(char_windows, word_windows):
            if stop - start >= self.least_chars:
                yield start, item[start:stop]


def normalize(text: bytes) -> str:
    """Decode and lowercase the text, and collapse its whitespace."""
    return " ".join(text.decode(errors="replace").lower().split())


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, the matched `item_ids` and `leaks` for each row.

    `leaks` is a sorted array of `LEAK_TYPE` structs, one per probe of `benchmark` (`item_id`,
    `text`) found in the text, so a long quote produces many. Each has the probe's `item_start` and
    `length`, its minimum `edits`, and the earliest `end` of such a match in the normalized text.
    Null and empty texts never match, on either side. Duplicate rows are preserved, and rows with a
    null id are dropped. Identical leaks from items that share an id are deduplicated.
    """
    return _with_leaks(select_docs_with_id(docs), benchmark, matching).select(
        "row.doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.array_distinct("leaks.item_id").alias("item_ids"),
        "leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the uncontaminated rows unchanged. An empty benchmark removes nothing."""
    return (
        _with_leaks(docs, benchmark, matching)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return each row of `docs` as a `row` struct alongside its `leaks`.

    Each process holds at most one block of probes. A single block needs no shuffle. With multiple
    blocks, each scans the documents and writes its matches, which are then joined back to the rows.
    """
    spark = docs.sparkSession
    row = F.struct("*").alias("row")
    segments = save(_segment_benchmark(benchmark, matching))
    total_chars = segments.agg(F.sum(F.length("stretch"))).first()[0] or 0
    block_count = math.ceil(total_chars / (BLOCK_PROBES * matching.probe_chars))
    if block_count <= 1:
        leaks = _search_probe_block(_broadcast_index(segments, matching), matching)
        return docs.select(row, F.sort_array(leaks).alias("leaks"))

    hashed_docs = docs.select(row, "text", F.sha2("text", 256).alias("digest"))
    location = new_location(spark, "leaks")
    block_col = F.pmod(F.xxhash64(*segments.columns), block_count)
    for block in range(block_count):
        index = _broadcast_index(segments.filter(block_col == block), matching)
        hits = hashed_docs.select(
            "digest", F.explode(_search_probe_block(index, matching)).alias("leak")
        )
        hits.distinct().write.mode("append").parquet(location)
        index.destroy()
    all_hits = spark.read.schema(hits.schema).parquet(storage.escape_glob(location))
    leaks_by_digest = all_hits.groupBy("digest").agg(
        F.sort_array(F.collect_list("leak")).alias("leaks")
    )
    joined = lookup_join(hashed_docs, leaks_by_digest, ["digest"], "left")
    return joined.select("row", F.coalesce("leaks", F.array()).alias("leaks"))


def _iter_segments(
    item: str, matching: MatchConfig
) -> Iterator[tuple[int, str, np.ndarray, np.ndarray]]:
    """Yield overlapping segments of an item, assigning each probe to one that fully contains it."""
    for _, probes in groupby(
        matching.probes(item), lambda probe: probe[0] // _STRETCH_STARTS
    ):
        starts, lengths = np.array(
            [(start, len(probe)) for start, probe in probes], np.int32
        ).T
        first = int(starts[0])
        stop = (starts + lengths).max()
        yield first, item[first:stop], starts - first, lengths


def _segment_benchmark(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return distinct segments: `item_id`, `item_start`, `stretch`, probe `offsets`, `lengths`."""
    probe_fields = dict.fromkeys(["offsets", "lengths"], pa.list_(pa.int32()))
    segments_type = pa.list_(
        pa.struct({"item_start": pa.int64(), "stretch": pa.string()} | probe_fields)
    )

    def segment_texts(texts: pa.Array) -> pa.Array:
        items = map(normalize, as_bytes(texts))
        return pa.array(
            [list(_iter_segments(item, matching)) for item in items], segments_type
        )

    segments = F.inline(map_texts("text", segment_texts, segments_type))
    return benchmark.select(F.col("item_id").cast("bigint"), segments).distinct()


def _broadcast_index(block: DataFrame, matching: MatchConfig) -> Broadcast:
    return block.sparkSession.sparkContext.broadcast(
        _build_index(block.toArrow(), matching)
    )


def _search_probe_block(index: Broadcast, matching: MatchConfig) -> Column:
    """Match one block's probes against `text`, returning a `LEAK_TYPE` array column."""

    def search(texts: pa.Array) -> pa.Array:
        return _ProbeIndex(matching, **index.value).search(texts)

    return map_texts("text", search, pa.list_(LEAK_TYPE), _CHUNK_BYTES)


def _code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and their boundary offsets."""
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return chars, np.cumsum([0, *map(len, texts)])


def _hash_qgrams(chars: np.ndarray, gram_chars: int, slot_count: int) -> np.ndarray:
    """Hash q-grams into `slot_count` slots (a power of two). Collisions only add false hits."""
    count = max(len(chars) - gram_chars + 1, 0)
    shifted = (chars[shift : shift + count] for shift in range(gram_chars))
    hashes = reduce(lambda acc, x: (acc + x) * _HASH_BASE, shifted, np.uint32(0))
    return hashes >> np.uint32(33 - slot_count.bit_length())


def _build_index(segments: pa.Table, matching: MatchConfig) -> dict:
    """Build the fields of a `_ProbeIndex` from benchmark segments."""
    chars, bounds = _code_points(segments["stretch"].to_pylist())
    counts = np.diff(bounds) - matching.gram_chars + 1
    starts = concat_ranges(bounds[:-1], counts)
    segment_ids = np.arange(len(segments)).repeat(counts)
    slot_count = min(32 << len(starts).bit_length(), 1 << 22)
    slots = _hash_qgrams(chars, matching.gram_chars, slot_count)[starts]
    keys = (segment_ids << _DIAGONAL_BITS) + bounds[segment_ids + 1] - starts
    slot_sizes = np.bincount(slots, minlength=slot_count)
    return {
        "sources": segments.select(["item_id", "item_start"]),
        "chars": chars,
        "bounds": bounds,
        "is_used": slot_sizes > 0,
        "slot_bounds": np.append(0, np.cumsum(slot_sizes)).astype(np.int32),
        "keys": keys[np.argsort(slots)],
    } | _build_probe_fields(segments, matching)


def _build_probe_fields(segments: pa.Table, matching: MatchConfig) -> dict:
    """Build the probe, group and core arrays, and each segment's edit budget and hit threshold."""
    list_arrays = [segments[name].combine_chunks() for name in ("offsets", "lengths")]
    offsets, lengths = (values.flatten().to_numpy() for values in list_arrays)
    segment_ids = list_arrays[0].value_parent_indices().to_numpy()
    group_starts, group_sizes = find_runs(
        segment_ids * _STRETCH_STARTS + offsets // _GROUP_STARTS
    )
    core_offsets = np.maximum.reduceat(offsets, group_starts)
    core_lengths = np.maximum(
        np.minimum.reduceat(offsets + lengths, group_starts) - core_offsets, 0
    )
    budget = matching.budget(lengths)
    segment_starts = find_runs(segment_ids)[0]
    min_hits = lengths + 1 - matching.gram_chars * (budget + 1)
    return {
        "probes": np.stack([offsets, lengths]),
        "groups": np.stack([group_starts, group_sizes]),
        "cores": np.stack([core_offsets, core_lengths]),
        "group_bounds": segment_ids[group_starts].searchsorted(
            np.arange(len(segments) + 1)
        ),
        "budget": np.maximum.reduceat(budget, segment_starts),
        "needed": np.minimum.reduceat(min_hits, segment_starts),
    }


def _expand_bands(
    bands: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Repeat each band once per index in its range, and append the indexes as a new row."""
    return np.vstack([np.repeat(bands, counts, axis=1), concat_ranges(starts, counts)])


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, rows.shape[1] // _BANDS_AT_ONCE + 1, axis=1)


def _best_matches(batches: list[np.ndarray]) -> np.ndarray:
    """Keep the match with the fewest edits, then the earliest end, for each text and probe.

    The array rows are text, segment, probe, edits and end.
    """
    matches = np.hstack(batches)
    matches = matches[:, np.lexsort(matches[::-1])]
    return matches[:, np.diff(matches[:3], prepend=-1).any(axis=0)]


@dataclass(frozen=True)
class _ProbeIndex:
    """Index of benchmark q-grams. A key plus a text position encodes the segment and diagonal."""

    matching: MatchConfig
    sources: pa.Table
    chars: np.ndarray
    bounds: np.ndarray
    is_used: np.ndarray
    slot_bounds: np.ndarray
    keys: np.ndarray
    probes: np.ndarray
    groups: np.ndarray
    cores: np.ndarray
    group_bounds: np.ndarray
    budget: np.ndarray
    needed: np.ndarray

    def search(self, texts: pa.Array) -> pa.Array:
        """Return a list of `LEAK_TYPE` structs for each text."""
        chars, bounds = _code_points(list(map(normalize, as_bytes(texts))))
        buffer = [np.empty((5, 0), np.int64)]
        for matches in self._matches(chars, bounds):
            buffer.append(matches)
            # Deduplicate to bound memory: repetitive text matches a probe on many diagonals.
            if len(buffer) > 8 + buffer[0].shape[1] // _BANDS_AT_ONCE:
                buffer = [_best_matches(buffer)]
        text, segment, probe, edits, end = _best_matches(buffer)
        item_id, start = self.sources.take(segment).columns
        offset, length = self.probes[:, probe].astype(np.int64)
        names = ["text", *(field.name for field in LEAK_TYPE)]
        match_table = pa.table(
            [text, item_id, start.to_numpy() + offset, edits, end, length], names
        )
        # Deduplicate, since two items with the same id may share a probe.
        match_table = (
            match_table.group_by(names, use_threads=False).aggregate([]).sort_by("text")
        )
        text, *fields = (match_table[name].combine_chunks() for name in names)
        leaks = pa.StructArray.from_arrays(fields, fields=list(LEAK_TYPE))
        return pa.ListArray.from_arrays(
            np.searchsorted(text, np.arange(len(bounds))), leaks
        )

    def _matches(self, chars: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of matches as arrays with rows text, segment, probe, edits and end."""
        for bands in _split_into_batches(
            self._in_each_text(self._full_bands(chars), bounds)
        ):
            start = self.group_bounds[bands[1]]
            stop = self.group_bounds[bands[1] + 1]
            for *band, group in _split_into_batches(
                _expand_bands(bands, start, stop - start)
            ):
                edits, _ = self._align(chars, bounds, *band, *self.cores[:, group])
                start, sizes = self.groups[:, group]
                candidates = _expand_bands(
                    band, start, sizes * (edits <= self.budget[band[1]])
                )
                for text, segment, diagonal, probe in _split_into_batches(candidates):
                    offset, length = self.probes[:, probe]
                    edits, end = self._align(
                        chars, bounds, text, segment, diagonal, offset, length
                    )
                    is_match = edits <= self.matching.budget(length)
                    yield np.stack([text, segment, probe, edits, end])[:, is_match]

    def _full_bands(self, chars: np.ndarray) -> np.ndarray:
        """Return the lowest diagonal's key for each band that meets the q-gram hit threshold."""
        slots = _hash_qgrams(chars, self.matching.gram_chars, len(self.is_used))
        positions = np.flatnonzero(self.is_used[slots])
        slot_starts = self.slot_bounds[slots[positions]]
        counts = self.slot_bounds[slots[positions] + 1] - slot_starts

        bands = [np.empty(0, np.int64)]
        for start, stop in pairwise(
            [*find_runs(np.cumsum(counts) // _HITS_AT_ONCE)[0], len(positions)]
        ):
            overlap_end = positions[stop - 1] + 2 * self.matching.probe_chars
            batch = slice(start, positions.searchsorted(overlap_end))
            hits = self.keys[
                concat_ranges(slot_starts[batch], counts[batch])
            ] + positions[batch].repeat(counts[batch])
            hits.sort()
            segment = hits >> _DIAGONAL_BITS
            last_hit = np.arange(len(hits)) + self.needed[segment] - 1
            in_band = hits.take(last_hit, mode="clip") - hits <= self.budget[segment]
            bands.append(np.unique(hits[in_band & (last_hit < len(hits))]))
        return np.unique(np.concatenate(bands))

    def _in_each_text(self, bands: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Repeat each band per text it overlaps, returning rows of text, segment and diagonal."""
        segment, stop = np.divmod(bands, 1 << _DIAGONAL_BITS)
        diagonal = stop - np.diff(self.bounds)[segment]
        inner_bounds = bounds[1:-1]
        first_text = inner_bounds.searchsorted(diagonal, side="right")
        counts = inner_bounds.searchsorted(stop + self.budget[segment]) - first_text + 1
        return np.stack(
            [
                concat_ranges(first_text, counts),
                segment.repeat(counts),
                diagonal.repeat(counts),
            ]
        )

    def _align(
        self,
        chars: np.ndarray,
        bounds: np.ndarray,
        text: np.ndarray,
        stretch: np.ndarray,
        diagonal: np.ndarray,
        offset: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the banded edit distance and end offset for each substring of a segment.

        Results are exact within the edit budget. All substrings are aligned together, one character
        at a time. A match may start and end anywhere in the text, and deviates from the band's
        diagonal by at most its probe's edit count.
        """
        max_edits = int(self.budget[stretch].max(initial=0))
        max_length = int(lengths.max(initial=0))
        starts = self.bounds[stretch] + offset
        window_starts = diagonal + offset - max_edits
        positions = window_starts + np.arange(max_length + 2 * max_edits)[:, None]
        window = chars.take(positions, mode="clip")
        window[(positions < bounds[text]) | (positions >= bounds[text + 1])] = _SENTINEL

        cost = np.zeros(
            (2 * max_edits + 1, len(stretch)),
            np.min_scalar_type(max_length + max_edits + 1),
        )
        # Any insertion length within the edit budget is a sum of these power-of-two gaps.
        final_cost = cost.copy()
        gaps = [1 << bit for bit in range(max_edits.bit_length())]
        for row in range(max_length):
            expected = self.chars.take(starts + row, mode="clip")
            prev_cost = cost
            cost = cost + (window[row : row + len(cost)] != expected)
            np.minimum(cost[:-1], prev_cost[1:] + 1, out=cost[:-1])
            for gap in gaps:
                np.minimum(cost[gap:], cost[:-gap] + gap, out=cost[gap:])
            finished = np.flatnonzero(lengths == row + 1)
            final_cost[:, finished] = cost[:, finished]

        return (
            final_cost.min(axis=0),
            window_starts + lengths + final_cost.argmin(axis=0) - bounds[text],
        )
