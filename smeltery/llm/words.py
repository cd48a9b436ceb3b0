"""Vectorized word tokenization and hashing for batches of texts."""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

SPACE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def _build_translation_table(separators: str) -> bytes:
    """Build a translation table that lowercases A-Z and maps every separator to a space."""
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase
    return bytes.maketrans(source.encode(), target.ljust(len(source)).encode())


_ASCII = [chr(code) for code in range(128)]
SPLIT_AT_WHITESPACE = _build_translation_table(string.whitespace)
SPLIT_AT_PUNCTUATION = _build_translation_table(
    "".join(char for char in _ASCII if not char.isalnum())
)
SPLIT_AT_NON_LETTERS = _build_translation_table(
    "".join(char for char in _ASCII if not char.isalpha())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((*values.shape[:-1], len(non_empty)), values.dtype)
    sums[..., non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=-1)
    return sums


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values and new offsets. Sorts ``values`` in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    indices = np.flatnonzero(is_new)
    return values[indices[:-1]], np.searchsorted(indices, offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class ByteReader:
    """Vectorized reader that loads up to eight bytes from each position as a single integer."""

    def __init__(self, data: bytes):
        self._eights = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def read(self, positions: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        return self._eights[positions] & _LOW_BYTE_MASKS[np.minimum(widths, 8)]


@dataclass(frozen=True)
class Words:
    """Words as spans of ``data``. Text ``i`` has words ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        parts = to_bytes_list(texts)
        data = b" ".join([b"", *parts, b""]).translate(translation_table)
        is_space = np.frombuffer(data, np.uint8) == SPACE
        transitions = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = transitions[0::2] + 1
        bounds = np.searchsorted(
            starts, sizes_to_offsets([len(part) + 1 for part in parts])
        )
        return cls(data, starts, transitions[1::2] - transitions[0::2], bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across processes."""
        reader = ByteReader(self.data)
        starts = self.starts
        lengths = self.lengths
        hashes = mix64(reader.read(starts, lengths))
        hashes += lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunks = reader.read(starts[pending] + offset, lengths[pending] - offset)
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[lengths[pending] > offset + 8]
        for idx, start, length in zip(
            pending, starts[pending].tolist(), lengths[pending].tolist()
        ):
            hashes[idx] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct strings and each word's index."""
        offsets = np.column_stack([self.starts, self.starts + self.lengths]).ravel()
        words_and_gaps = split_at_offsets(self.data, np.append(offsets, len(self.data)))
        encoded = words_and_gaps.take(np.arange(0, len(offsets), 2)).dictionary_encode()
        return encoded.dictionary.cast(pa.large_string()), encoded.indices.to_numpy()
