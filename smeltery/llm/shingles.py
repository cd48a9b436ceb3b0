"""Word shingle sets for batches of texts, and a sketch of shingle frequencies."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from smeltery.llm.tasks import map_batches, rebatch_by_size
from smeltery.llm.words import (
    SPLIT_AT_WHITESPACE,
    Words,
    sizes_to_offsets,
    unique_per_segment,
    concat_ranges,
    mix64,
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SKETCH_PARTS = 64


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ``width``-word shingle, and per-text offsets into the hashes.

    A text shorter than ``width`` words has one shingle, or none if it has no words. The top byte
    of a hash decreases with shingle length. Long words are rare, so rare shingles tend to sort
    first.
    """
    words = Words.of(texts, SPLIT_AT_WHITESPACE)
    word_counts = words.counts
    # Pad each text with empty words so that a short text still fills one shingle.
    offsets = sizes_to_offsets(word_counts + width - 1)
    positions = concat_ranges(offsets[:-1], word_counts)
    word_hashes, word_lengths = np.zeros((2, offsets[-1] + width), np.uint64)
    word_hashes[positions], word_lengths[positions] = words.hashes(), words.lengths
    combined_hashes, shingle_lengths = np.zeros((2, offsets[-1]), np.uint64)
    for shift in range(width):
        combined_hashes *= _HASH_MULTIPLIER
        combined_hashes += word_hashes[shift : shift + len(combined_hashes)]
        shingle_lengths += word_lengths[shift : shift + len(shingle_lengths)]
    shingles = (255 - np.minimum(shingle_lengths, 255)) << 56 | mix64(
        combined_hashes
    ) >> 8
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return shingles[concat_ranges(offsets[:-1], shingle_counts)], sizes_to_offsets(
        shingle_counts
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`hash_shingles`, but sort and deduplicate each text's hashes."""
    return unique_per_segment(*hash_shingles(texts, width))


def get_sketch_slots(shingles: np.ndarray, num_slots: int) -> np.ndarray:
    return shingles.view(np.int64) & num_slots - 1


def build_frequency_sketch(docs: DataFrame, width: int, bits: int) -> np.ndarray:
    """Build a sketch of ``2 ** bits`` slots, each holding log2 of its count above the baseline.

    Each task counts its shingles by slot, then the partial counts are summed in parallel by
    shard. Nearly all slots are 0; boilerplate and heavily duplicated texts give higher values.
    """
    num_slots = 1 << bits
    num_shards = min(_SKETCH_PARTS, 1 << bits)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros(num_slots, np.uint32)
        for batch in rebatch_by_size(batches):
            slots = get_sketch_slots(hash_shingles(batch["text"], width)[0], num_slots)
            np.add.at(counts, slots, np.uint32(1))
        if counts.any():
            # Split into byte planes so that small counts compress to almost nothing.
            planes = counts.view(np.uint8).reshape(num_shards, -1, 4).transpose(0, 2, 1)
            yield range(num_shards), [
                zstandard.compress(shard.tobytes(), 1) for shard in planes
            ]

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard_id, compressed in zip(batch["part"].to_pylist(), batch["counts"]):
                planes = np.frombuffer(
                    zstandard.decompress(compressed.as_py()), np.uint8
                )
                counts = planes.reshape(4, -1).T.copy().view(np.uint32).ravel()
                totals[shard_id] = totals.get(shard_id, np.float64(0)) + counts
        yield list(totals), [
            _quantize_counts(counts).tobytes() for counts in totals.values()
        ]

    partial_counts = map_batches(
        docs.select("text"), count_shingles, "part int, counts binary"
    )
    merged = map_batches(
        partial_counts.repartition("part"), merge_counts, "part int, levels binary"
    )
    levels = np.zeros((num_shards, num_slots // num_shards), np.uint8)
    for shard_id, values in merged.collect():
        levels[shard_id] = np.frombuffer(values, np.uint8)
    return levels.ravel()


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    median = np.median(counts)
    excess = counts - median
    is_outlier = excess > 4 * np.sqrt(median) + 1
    return np.where(is_outlier, np.log2(np.maximum(excess, 1)), 0).astype(np.uint8)
