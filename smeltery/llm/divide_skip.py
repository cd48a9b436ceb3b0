"""T-occurrence search over the inverted index of one tile of sets.

Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches", 2008.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cached_property
from heapq import heappop, heappush

import numpy as np

from smeltery.llm.words import sizes_to_offsets

# Cost of probing a long posting list relative to merging a short one, as tuned in the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each element to a sorted posting list of the ids of the sets that contain it.

    The posting lists are stored contiguously in one sorted array, with each entry encoded as
    ``list_id * num_sets + set_id``.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        self._sets = len(offsets) - 1
        self._bounds = offsets
        _, self._list_of, self._lengths = np.unique(elements, False, True, True)
        self._starts = sizes_to_offsets(self._lengths)
        set_ids = np.repeat(np.arange(self._sets), np.diff(offsets))
        self._entries = np.sort(self._list_of * self._sets + set_ids)

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, candidate_mask: bytearray
    ) -> Iterator[tuple]:
        """Yield ``(set_id, count)`` for candidates in at least ``min_count`` of the posting lists.

        A heap holds the head of each list. If the smallest set id occurs in too few lists, no id
        below the ``min_count``-th smallest head can qualify, so the lists behind it skip to it.
        """
        entries = memoryview(self._entries)
        num_sets = self._sets
        heap = []
        cursors = list(
            zip(self._starts[list_ids].tolist(), self._starts[list_ids + 1].tolist())
        )
        target = 0
        while (target := candidate_mask.find(1, target)) >= 0:
            while heap and heap[0][0] < target:
                cursors.append(heappop(heap)[1:])
            for pos, end in cursors:
                base = entries[pos] - entries[pos] % num_sets
                if (pos := bisect_left(entries, base + target, pos, end)) < end:
                    heappush(heap, (entries[pos] - base, pos, end))
            if len(heap) < min_count or heap[0][0] >= len(candidate_mask):
                return
            min_id, cursors = heap[0][0], []
            while heap and heap[0][0] == min_id:
                cursors.append(heappop(heap)[1:])
            if len(cursors) >= min_count:
                if candidate_mask[min_id]:
                    yield min_id, len(cursors)
                target = min_id + 1
            else:
                cursors += [
                    heappop(heap)[1:] for _ in range(min_count - 1 - len(cursors))
                ]
                target = heap[0][0]

    def search(
        self, query: int, required_overlap: np.ndarray, candidate_mask: bytearray
    ) -> Iterator[tuple]:
        """Yield ``(set_id, overlap)`` for candidates with their required overlap with ``query``.

        DivideSkip splits the query's posting lists into long and short ones. A match must occur in
        enough short lists, so these are merged, and each resulting set is looked up in the long
        lists by binary search. The caller may clear ``candidate_mask`` entries between results.
        """
        list_ids = self._list_of[self._bounds[query] : self._bounds[query + 1]]
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        min_overlap = int(required_overlap[np.frombuffer(candidate_mask, bool)].min())
        num_long = min(
            int(
                min_overlap / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)
            ),
            min_overlap - 1,
        )
        long_list_bases = np.sort(list_ids[:num_long]) * self._sets
        for set_id, count in self._merge_skip(
            list_ids[num_long:], min_overlap - num_long, candidate_mask
        ):
            probe_keys = long_list_bases + set_id
            probed = self._entries.take(
                np.searchsorted(self._entries, probe_keys), mode="clip"
            )
            if (
                overlap := count + np.count_nonzero(probed == probe_keys)
            ) >= required_overlap[set_id]:
                yield set_id, overlap


class Tile:
    """A batch of non-empty sets of 64-bit hashes, small enough to search in one task."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        self._threshold = threshold
        self._elements = np.concatenate(sets)
        self._sizes = np.array([len(hashes) for hashes in sets])
        # Bitmap filter: each bit is the parity of the number of elements hashed to it. The Hamming
        # distance is a lower bound on the symmetric difference, which prunes most pairs cheaply.
        num_bits = 64 << (int(self._sizes.mean()) // 32).bit_length()
        set_ids = np.repeat(np.arange(len(sets)), self._sizes)
        counts = np.zeros(len(sets) * num_bits, np.uint8)
        np.add.at(
            counts,
            set_ids * num_bits + (self._elements.view(np.int64) & num_bits - 1),
            np.uint8(1),
        )
        self._parities = (
            np.packbits(counts & 1).view(np.uint64).reshape(len(sets), -1).T.copy()
        )

    @cached_property
    def _lists(self) -> InvertedIndex:
        return InvertedIndex(self._elements, sizes_to_offsets(self._sizes))

    def _candidates(self, query: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the required overlaps and the candidate mask for the sets before ``end``."""
        sizes = self._sizes
        overlap_ratio = self._threshold / (1 + self._threshold)
        size_sums = sizes[:end] + sizes[query]
        required_overlap = -(
            -size_sums * overlap_ratio.numerator // overlap_ratio.denominator
        )
        bit_diffs = np.bitwise_count(
            self._parities[:, :end] ^ self._parities[:, query, None]
        )
        min_distance = np.maximum(
            bit_diffs.sum(axis=0, dtype=np.int64), abs(sizes[:end] - sizes[query])
        )
        return required_overlap, size_sums - min_distance >= 2 * required_overlap

    def partners(self, query: int, end: int) -> Iterator[tuple[int, float]]:
        """Yield the id and Jaccard similarity of each set before ``end`` that matches ``query``."""
        required_overlap, is_candidate = self._candidates(query, end)
        if is_candidate.any():
            for set_id, overlap in self._lists.search(
                query, required_overlap, bytearray(is_candidate)
            ):
                yield set_id, overlap / (
                    self._sizes[set_id] + self._sizes[query] - overlap
                )

    def links(self, groups: np.ndarray, queries: Sequence[int]) -> np.ndarray:
        """Return the group ids after merging each query's group with those of earlier similar sets.

        A merged group takes the smaller id. Sets already in the same group are not compared, so a
        tile of near duplicates costs about one search per set rather than one per pair.
        """
        groups = groups.copy()
        for query in queries:
            required_overlap, is_candidate = self._candidates(query, query)
            candidate_mask = bytearray(is_candidate & (groups[:query] != groups[query]))
            for set_id, _ in (
                self._lists.search(query, required_overlap, candidate_mask)
                if 1 in candidate_mask
                else ()
            ):
                merge_mask = (groups == groups[set_id]) | (groups == groups[query])
                groups[merge_mask] = min(groups[set_id], groups[query])
                np.frombuffer(candidate_mask, bool)[merge_mask[:query]] = False
        return groups
