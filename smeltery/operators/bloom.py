"""A size-bounded Bloom filter for pre-filtering a large table before a join with few keys.

The filter is passed as a scalar subquery, so the membership test runs as part of the scan and
needs no Python worker.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum filter size in 64-bit words (32 MB).
MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 4
_SATURATED_KEYS_PER_WORD = 48
# Each key sets three bits in one word, selected by the hash bits at these offsets.
_HASH_BIT_SHIFTS = (40, 48, 56)


def _word_index_and_mask(
    columns: Sequence[Column | str], num_words: int
) -> tuple[Column, Column]:
    """Return a key's word index in the filter and the bit mask it sets in that word."""
    key_hash = xxhash64(*columns)
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _HASH_BIT_SHIFTS
    )
    first, second, third = (
        call_function("shiftleft", one, pos) for pos in bit_positions
    )
    return pmod(key_hash, lit(num_words)).cast("int"), first.bitwiseOR(
        second
    ).bitwiseOR(third)


def bloom_might_contain(
    keys: DataFrame, *columns: Column | str, max_words: int = MAX_WORDS
) -> Column:
    """Test whether ``columns`` match a row of ``keys`` (null-safe), with 1% false positives.

    Exceeding the filter's capacity raises the false positive rate but never causes false
    negatives. ``keys`` is read twice, and its column types must match those of ``columns``.
    """
    num_keys = keys.count()
    if not 0 < num_keys <= max_words * _SATURATED_KEYS_PER_WORD:
        return lit(num_keys > 0)
    words = np.zeros(min(num_keys // _KEYS_PER_WORD + 1, max_words), np.int64)
    word_index, mask = _word_index_and_mask(keys.columns, len(words))
    word_masks = keys.groupBy(word_index).agg(bit_or(mask)).toArrow()
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    filter_table = pa.table(
        {"unset": pa.ListArray.from_arrays([0, len(words)], ~words)}
    )
    unset_bits = keys.sparkSession.createDataFrame(filter_table).scalar()

    word_index, mask = _word_index_and_mask(columns, len(words))
    return get(unset_bits, word_index).bitwiseAND(mask) == 0
