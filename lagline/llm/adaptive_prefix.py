"""Task-local adaptive prefix filtering for Jaccard similarity (Wang, Li and Feng, 2012).

With shingles in a global order, rarest first, two similar sets must share at least one shingle in
their prefixes. Prefixes extended by `k - 1` shingles must share at least `k`. A longer prefix costs
more to probe but yields fewer false positives, so `k` is chosen per set and stored as `matches`.
A shingle's *level* is the smallest `k` whose prefix contains it.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from lagline.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_within,
    from_lists,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from lagline.llm.texts import WHITESPACE, split_words, hash_strings

MAX_MATCHES = 8

# Per-shingle cost of verifying a candidate, relative to reading one index entry.
_VERIFY_COST = 0.25


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, and offsets.

    A non-empty text shorter than `width` words yields a single shingle of all its words.
    """
    words, offsets = split_words(texts, WHITESPACE)
    word_counts = np.diff(offsets)
    starts = offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    padded = np.zeros(len(words) + (width - 1) * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hash_strings(words)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[position:][: len(hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return distinct_within(
        mix64(hashes[concat_ranges(starts, shingle_counts)]),
        lengths_to_offsets(shingle_counts),
    )


def allowed_misses(size, threshold: Fraction):
    """Return how many of a set's `size` shingles can be missing from a similar set."""
    return size * (threshold.denominator - threshold.numerator) // threshold.denominator


def choose_matches(frequencies: np.ndarray, threshold: Fraction) -> int:
    """Choose the `k` with the lowest estimated cost, given a set's ascending shingle frequencies.

    Each candidate accounts for `k` of the entries in the prefix's posting lists.
    """
    max_misses = allowed_misses(len(frequencies), threshold)
    posting_counts = np.cumsum(frequencies[: max_misses + MAX_MATCHES] - 1)[max_misses:]
    candidate_counts = posting_counts / np.arange(1, len(posting_counts) + 1)
    return (
        int(
            np.argmin(
                posting_counts + candidate_counts * len(frequencies) * _VERIFY_COST
            )
        )
        + 1
    )


class PrefixIndex:
    """Inverted index over set prefixes, which any number of other sets can probe for similar sets.

    Each set is a row with its `id`, `size`, `shared` shingles (those also in other sets, rarest
    first), the number of those in the shortest `prefix`, the required `matches`, and the `label`
    and `weight` of its known group. A probe searches only groups that rank above its own, by
    weight and then label, so each pair of groups is compared in one direction only.
    """

    def __init__(self, sets: pa.RecordBatch, threshold: Fraction):
        self._threshold = threshold
        self._ids, self._sizes, self._labels, self._weights, prefix_lengths = (
            sets[name].to_numpy()
            for name in ("id", "size", "label", "weight", "prefix")
        )
        shingles, self._offsets = from_lists(sets["shared"])
        self._shingles, self._codes = np.unique(shingles, return_inverse=True)
        self._is_held = np.zeros(len(self._shingles), bool)

        indexed_lengths = np.minimum(
            prefix_lengths + MAX_MATCHES - 1, np.diff(self._offsets)
        )
        codes = self._codes[concat_ranges(self._offsets[:-1], indexed_lengths)]
        order = np.argsort(codes)
        self._members = segment_ids(indexed_lengths)[order]
        self._levels = concat_ranges(2 - prefix_lengths, indexed_lengths)[order]
        self._lists = lengths_to_offsets(
            np.bincount(codes, minlength=len(self._shingles))
        )

    def links(self, probes: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
        """Yield (probe id, matched id, overlap) for one similar set per probe and matching group."""
        shingles, offsets = from_lists(probes["shared"])
        for row, probe in enumerate(probes.drop_columns("shared").to_pylist()):
            probe_shingles = shingles[offsets[row] : offsets[row + 1]]
            candidate_rows = self.candidates(probe, probe_shingles)
            if len(candidate_rows):
                overlaps = self._overlaps(probe_shingles, candidate_rows)
                similar = np.flatnonzero(
                    self._is_similar(overlaps, probe["size"], candidate_rows)
                )
                first_per_group = np.unique(
                    self._labels[candidate_rows[similar]], return_index=True
                )[1]
                for idx in similar[first_per_group]:
                    yield probe["id"], self._ids[candidate_rows[idx]], overlaps[idx]

    def candidates(self, probe: dict, shingles: np.ndarray) -> np.ndarray:
        """Return the row indices of higher-ranked sets that pass the prefix and size filters."""
        codes = self._known(shingles[: probe["prefix"] + probe["matches"] - 1])
        postings = concat_ranges(
            self._lists[codes], self._lists[codes + 1] - self._lists[codes]
        )
        hits = np.bincount(
            self._members[postings[self._levels[postings] <= probe["matches"]]]
        )
        rows = np.flatnonzero(hits >= probe["matches"])
        weight_diff = self._weights[rows] - probe["weight"]
        ranks_higher = np.where(
            weight_diff == 0, self._labels[rows] > probe["label"], weight_diff > 0
        )
        max_overlaps = np.minimum(
            self._offsets[rows + 1] - self._offsets[rows], len(shingles)
        )
        return rows[ranks_higher & self._is_similar(max_overlaps, probe["size"], rows)]

    def _known(self, shingles: np.ndarray) -> np.ndarray:
        codes = np.searchsorted(self._shingles, shingles, "right") - 1
        return codes[self._shingles[codes] == shingles]

    def _overlaps(self, shingles: np.ndarray, rows: np.ndarray) -> np.ndarray:
        codes = self._known(shingles)
        sizes = self._offsets[rows + 1] - self._offsets[rows]
        self._is_held[codes] = True
        in_probe = self._is_held[self._codes[concat_ranges(self._offsets[rows], sizes)]]
        self._is_held[codes] = False
        return segment_sums(in_probe, lengths_to_offsets(sizes), np.int64)

    def _is_similar(
        self, overlaps: np.ndarray, size: int, rows: np.ndarray
    ) -> np.ndarray:
        union_sizes = size + self._sizes[rows] - overlaps
        return (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )
