"""Detect benchmark contamination in a corpus with partition-local Wu-Manber n-gram search."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    xxhash64,
)

from smeltery.llm.sieve import sparse_join
from smeltery.llm.tasks import filter_by_operator, map_texts, quoted, text_or_empty
from smeltery.llm.words import (
    SPACE,
    SPLIT_AT_PUNCTUATION,
    to_bytes_list,
    sizes_to_offsets,
    concat_ranges,
)
from smeltery.llm.wu_manber import PatternSet
from smeltery.runtime import snapshot

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast shard. The search tables are about ten times this size.
SHARD_BYTES = 8 << 20

_HITS_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


class _ConcatenatedTexts:
    """Texts joined by a delimiter into one byte string, with a single space around every word.

    A pattern in the same format can therefore match only whole words within a single text.
    """

    def __init__(self, texts: pa.Array):
        word_lists = [
            text.translate(SPLIT_AT_PUNCTUATION).split()
            for text in to_bytes_list(texts)
        ]
        self.counts = np.array([len(words) for words in word_lists], np.int64)
        self.data = b"|".join(b" ".join([b"", *words, b""]) for words in word_lists)
        # Text i covers spaces[bounds[i]:bounds[i + 1]]: one before each word and one trailing.
        self.spaces = np.flatnonzero(np.frombuffer(self.data, np.uint8) == SPACE)
        self.bounds = sizes_to_offsets(self.counts + 1)


class _NgramIndex:
    """Inverted index from distinct word n-grams to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window: int):
        joined = _ConcatenatedTexts(items["text"].combine_chunks())
        ngram_sizes = np.minimum(joined.counts, window)
        ngrams_per_item = np.where(ngram_sizes > 0, joined.counts - ngram_sizes + 1, 0)
        item_indices = np.repeat(np.arange(len(items)), ngrams_per_item)
        start_spaces = concat_ranges(joined.bounds[:-1], ngrams_per_item)
        starts = joined.spaces[start_spaces]
        ends = joined.spaces[start_spaces + ngram_sizes[item_indices]] + 1
        ngrams = (joined.data[start:end] for start, end in zip(starts, ends))
        ngram_ids = (
            pa.array(ngrams, pa.large_binary()).dictionary_encode().indices.to_numpy()
        )
        _, first_indices, counts = np.unique(
            ngram_ids, return_index=True, return_counts=True
        )
        self._patterns = PatternSet(
            joined.data, starts[first_indices], ends[first_indices]
        )
        self._widths = ngram_sizes[item_indices[first_indices]]
        self._owners = item_indices[np.argsort(ngram_ids)]
        self._owner_bounds = sizes_to_offsets(counts)
        self._item_ids = items["item_id"].to_pylist()

    def _items_holding(self, ngram_ids: np.ndarray) -> list[str]:
        starts = self._owner_bounds[ngram_ids]
        ends = self._owner_bounds[ngram_ids + 1]
        item_indices = np.unique(self._owners[concat_ranges(starts, ends - starts)])
        return sorted({self._item_ids[index] for index in item_indices} - {None})

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, list, list]:
        joined = _ConcatenatedTexts(texts)
        matches = np.fromiter(self._patterns.occurrences(joined.data), (np.int64, 2))
        start_spaces = np.searchsorted(joined.spaces, matches[:, 0])
        ngram_ids = matches[:, 1]
        matches_by_text = defaultdict(list)
        for match_index, text_number in enumerate(
            np.searchsorted(joined.bounds, start_spaces, "right").tolist()
        ):
            matches_by_text[text_number - 1].append(match_index)
        hit_words = [[]] * len(texts)
        item_ids = [[]] * len(texts)
        for text_number, match_indices in matches_by_text.items():
            word_positions = concat_ranges(
                start_spaces[match_indices] - joined.bounds[text_number],
                self._widths[ngram_ids[match_indices]],
            )
            hit_words[text_number] = np.unique(word_positions).tolist()
            item_ids[text_number] = self._items_holding(
                np.unique(ngram_ids[match_indices])
            )
        return joined.counts, hit_words, item_ids


def _find_hits(
    docs: DataFrame, items_df: DataFrame, window: int, keep: Sequence[str]
) -> DataFrame:
    ngram_index = docs.sparkSession.sparkContext.broadcast(
        _NgramIndex(items_df.toArrow(), window)
    )
    return map_texts(
        docs, lambda texts: ngram_index.value.hits(texts), _HITS_SCHEMA, keep
    )


def _find_hits_sharded(
    docs: DataFrame, shards: Sequence[DataFrame], window: int, keep: Sequence[str]
) -> DataFrame:
    """Scan the corpus once per shard, joining earlier hits into the final pass by text digest."""

    def union_arrays(arrays: Column) -> Column:
        return array_sort(array_distinct(flatten(array_compact(arrays))))

    hit_columns = ("hit_words", "item_ids")
    keep_columns = [
        quoted(name) for name in keep if name.lower() not in ("n_words", *hit_columns)
    ]
    digest = sha2(text_or_empty(), 256).alias("digest")
    keyed_df = docs.select("text", digest, struct(*keep_columns).alias("kept"))
    shard_results = (
        _find_hits(keyed_df, shard, window, ["digest"]) for shard in shards[:-1]
    )
    hit_dfs = [
        snapshot(df.filter("size(hit_words) > 0").distinct(), "hits")
        for df in shard_results
    ]
    agg_exprs = [
        union_arrays(collect_list(name)).alias(f"earlier_{name}")
        for name in hit_columns
    ]
    earlier_hits_df = snapshot(
        reduce(DataFrame.union, hit_dfs).groupBy("digest").agg(*agg_exprs), "hits"
    )
    joined_df = sparse_join(keyed_df, earlier_hits_df, ["digest"], "left")
    final_pass_df = _find_hits(
        joined_df, shards[-1], window, ["kept", *earlier_hits_df.columns[1:]]
    )
    merged_hits = [
        union_arrays(array(name, f"earlier_{name}")).alias(name) for name in hit_columns
    ]
    return final_pass_df.select("kept.*", "n_words", *merged_hits)


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    keep: Sequence[str] = ("doc_id",),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns, ``n_words``, ``hit_words`` and ``item_ids`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every
    n-gram of ``window`` words in a ``benchmark`` item (``item_id``, ``text``) is a search
    pattern; shorter items are matched in full. ``hit_words`` holds the zero-based positions of
    the words covered by a match. ``item_ids`` holds the matched items' ids as sorted strings.

    The corpus is not shuffled. The benchmark's size is computed up front, and it is broadcast in
    shards of about ``shard_bytes``. Each shard requires one scan of the corpus.

    Null or empty text has no words in either input. Items with a null id contribute to
    ``hit_words`` but not to ``item_ids``. Benchmark items are deduplicated, while duplicate
    documents are preserved. An empty benchmark produces no hits.
    """
    item_columns = [col("item_id").cast("string"), text_or_empty().alias("text")]
    items_df = benchmark.select(*item_columns).filter("text != ''").distinct()
    n_shards = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 0) / shard_bytes
    )
    if n_shards <= 1:
        return _find_hits(docs, items_df, window, keep)
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    shards = [items_df.filter(shard_id == index) for index in range(n_shards)]
    return _find_hits_sharded(docs, shards, window, keep)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents in which :func:`benchmark_hits` finds a match, preserving all columns."""
    find_hits = partial(benchmark_hits, benchmark=benchmark, window=window)
    return filter_by_operator(docs, find_hits, size("hit_words") == 0)
