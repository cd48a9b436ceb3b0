"""Wu-Manber multi-pattern search over bytes.

Wu and Manber, "A fast algorithm for multi-pattern searching", 1994.
"""

from collections.abc import Iterator

import numpy as np

from smeltery.llm.words import ByteReader

_MAX_TABLE_BITS = 25
_LANE_BYTES = 512
# Patterns are grouped by length so that one short pattern doesn't limit every shift.
_LENGTH_CLASSES = (8, 16, 24)
# 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class _WuManberTables:
    """The shift table and hash buckets for the first ``width`` bytes of a group of patterns."""

    def __init__(
        self,
        source: ByteReader,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        width: int,
    ):
        self.width = width
        self.block = min((width + 1) // 2, 8)
        self.last = width - self.block
        self.bits = min((16 * len(pattern_ids) * width).bit_length(), _MAX_TABLE_BITS)
        # Safe shift for a window ending in a given block: align with the block's rightmost
        # occurrence in any pattern, or skip past the block if no pattern contains it.
        self.shifts = np.full(1 << self.bits, self.last + 1, np.uint8)
        for offset in range(self.last + 1):
            self.shifts[self._slots(source, starts + offset)] = self.last - offset
        keys = self._bucket_keys(source, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.patterns = pattern_ids[order]

    def _slots(self, text: ByteReader, positions: np.ndarray) -> np.ndarray:
        return (
            text.read(positions, self.block) * _HASH_MULTIPLIER >> 64 - self.bits
        ).view(np.int64)

    def _bucket_keys(self, text: ByteReader, starts: np.ndarray) -> np.ndarray:
        """Key each window by its last block's hash, with two earlier blocks as a secondary key."""
        prefix_hash = self._slots(text, starts) * 31 + self._slots(
            text, starts + self.last // 2
        )
        return self._slots(text, starts + self.last) << 32 | prefix_hash

    def _stops(self, text: ByteReader, size: int) -> np.ndarray:
        """Return the positions of zero-shift windows, scanning the text in vectorized lanes."""
        num_windows = size - self.width + 1
        starts = np.arange(0, num_windows, _LANE_BYTES)
        ends = np.minimum(starts + _LANE_BYTES, num_windows)
        positions = [starts[:0]]
        while len(starts):
            shifts = self.shifts[self._slots(text, starts + self.last)]
            positions.append(starts[shifts == 0])
            starts = starts + np.maximum(shifts, 1)
            is_active = starts < ends
            starts, ends = starts[is_active], ends[is_active]
        return np.concatenate(positions)

    def candidates(self, text: ByteReader, size: int) -> Iterator[tuple[int, int]]:
        """Yield unverified ``(position, pattern_id)`` pairs whose bucket keys match."""
        positions = self._stops(text, size)
        keys = self._bucket_keys(text, positions)
        starts, ends = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        for position, start, end in np.column_stack([positions, starts, ends])[
            starts < ends
        ].tolist():
            for pattern_id in self.patterns[start:end].tolist():
                yield position, pattern_id


class PatternSet:
    """Non-empty patterns, stored as spans of one buffer so overlapping patterns share bytes."""

    def __init__(self, source: bytes, starts: np.ndarray, ends: np.ndarray):
        self._source = source
        self._starts = starts
        self._ends = ends
        reader = ByteReader(source)
        lengths = ends - starts
        classes = np.digitize(lengths, _LENGTH_CLASSES)
        groups = [
            np.flatnonzero(classes == length_class)
            for length_class in np.unique(classes)
        ]
        self._tables = [
            _WuManberTables(
                reader,
                pattern_ids,
                starts[pattern_ids],
                min(int(lengths[pattern_ids].min()), 255),
            )
            for pattern_ids in groups
        ]

    def occurrences(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield ``(position, pattern_id)`` for every match, including overlapping matches."""
        reader = ByteReader(text)
        for tables in self._tables:
            for position, pattern_id in tables.candidates(reader, len(text)):
                start = self._starts[pattern_id]
                end = self._ends[pattern_id]
                if text.startswith(self._source[start:end], position):
                    yield position, pattern_id
