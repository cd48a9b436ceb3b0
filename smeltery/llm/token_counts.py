"""Token counting for SentencePiece BPE models, without materializing the tokens."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from smeltery.llm.tasks import SLICE_BYTES, map_texts
from smeltery.llm.vocabularies import read_vocabulary
from smeltery.llm.words import sizes_to_offsets, split_at_offsets, sum_segments

# SentencePiece represents a space with this character.
_SPACE_MARK = "▁"
_SEGMENT_CACHE_SIZE = 1_000_000
_MAX_CACHED_SEGMENT_BYTES = 48
_PROBE_TEXT = "Counting  tokens:\tunmistakably 1234 naïve 語\U000e0041\n"


def count_merges(text: str, ranks: Mapping[str, int]) -> int:
    """Count the BPE merges in ``text``, taking the lowest-ranked adjacent pair, leftmost first.

    Symbols start as characters in a linked list. A heap holds the mergeable pairs, and entries
    made stale by an earlier merge are skipped when popped. Runs in O(n log n).
    """
    length, get_rank = len(text), ranks.get
    pair_ranks = enumerate(map(get_rank, map(add, text, text[1:])))
    heap = [
        (rank, left, left + 1, left + 2)
        for left, rank in pair_ranks
        if rank is not None
    ]
    heapify(heap)
    # Symbols are identified by start offset, so a symbol's next pointer is also its end offset.
    next_start = list(range(1, length + 1))
    prev_start = list(range(-1, length))
    num_merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_start[left] != right or next_start[right] != end:
            continue
        num_merges += 1
        next_start[left], next_start[right], prev_start[end] = end, -1, left
        if left and (rank := get_rank(text[prev_start[left] : end])) is not None:
            heappush(heap, (rank, prev_start[left], left, end))
        if (
            end < length
            and (rank := get_rank(text[left : next_start[end]])) is not None
        ):
            heappush(heap, (rank, left, end, next_start[end]))
    return num_merges


def _pack_byte_pairs(data: bytes) -> np.ndarray:
    """Pack each pair of adjacent bytes into a little-endian uint16."""
    return np.ndarray(max(len(data) - 1, 0), "<u2", data + b"\0", strides=(1,))


class TokenCounter:
    """Counts tokens for a BPE model with byte fallback.

    SentencePiece is used only to load the model and normalize texts. Texts are split between
    bytes that are never adjacent in a vocabulary piece. No merge can cross such a boundary, so
    token counts can be cached per segment.
    """

    def __init__(self, model: bytes):
        self._model, self._counts = model, {}
        processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(token_id).replace(
                _SPACE_MARK, " "
            ): processor.get_score(token_id)
            for token_id in range(len(processor))
            if not any(check(token_id) for check in special_checks)
        }
        score_to_rank = {
            score: rank for rank, score in enumerate(sorted({*scores.values()})[::-1])
        }
        self._ranks = {piece: score_to_rank[score] for piece, score in scores.items()}
        self._without_known = {ord(piece): None for piece in scores if len(piece) == 1}
        # Never split before a UTF-8 continuation byte, which would break up a character.
        self._may_cut = np.arange(1 << 16) >> 14 != 0b10
        self._may_cut[
            _pack_byte_pairs(b"\xff".join(piece.encode() for piece in scores))
        ] = False
        probe = processor.normalize(_PROBE_TEXT).replace(_SPACE_MARK, " ").encode()
        if self._count_segment(probe) != len(processor.encode(_PROBE_TEXT)):
            raise ValueError(
                "The model is not a SentencePiece BPE model with byte fallback."
            )

    @cached_property
    def _normalise(self):
        return SentencePieceProcessor(model_proto=self._model).normalize

    def _count_segment(self, segment: bytes) -> int:
        text = segment.decode()
        # An out-of-vocabulary character falls back to one symbol per byte and never merges.
        unknown_chars = text.translate(self._without_known)
        num_symbols = len(text) - len(unknown_chars) + len(unknown_chars.encode())
        count = num_symbols - count_merges(text, self._ranks)
        if len(segment) <= _MAX_CACHED_SEGMENT_BYTES:
            self._counts[segment] = count
        return count

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the token count of each text."""
        if len(self._counts) > _SEGMENT_CACHE_SIZE:
            self._counts.clear()
        normalized = [
            self._normalise(text).replace(_SPACE_MARK, " ").encode() for text in texts
        ]
        data = b"".join(normalized)
        text_offsets = sizes_to_offsets([len(text) for text in normalized])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[_pack_byte_pairs(data)]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = split_at_offsets(data, boundaries).dictionary_encode()
        get_cached = self._counts.get
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [get_cached(seg) or self._count_segment(seg) for seg in distinct], np.int64
        )
        return sum_segments(
            counts[segments.indices.to_numpy()],
            np.searchsorted(boundaries, text_offsets),
        )


def count_tokens(
    docs: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row.

    Counts match SentencePiece without BOS or EOS tokens; strings such as ``<s>`` are treated as
    ordinary text. No shuffle is needed, and there is no limit on text or word length. A null or
    empty text has no tokens. Duplicate rows are preserved.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(
        TokenCounter(read_vocabulary(spark, model_path))
    )

    def count_batch(texts: pa.Array) -> tuple:
        return pc.binary_length(texts), counter.value.count(texts.to_pylist())

    return map_texts(
        docs, count_batch, "n_bytes bigint, n_tokens bigint", keep, 4 * SLICE_BYTES
    )
