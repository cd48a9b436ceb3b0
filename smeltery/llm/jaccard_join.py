"""Near-duplicate detection: an exact Jaccard self-join on word shingles, using T-occurrence search.

Spark co-locates candidate documents, and DivideSkip verifies which of them are similar.

1. Prefix filtering: shingles are globally ordered, rarest first. Similar documents share several
   leading shingles, their *prefixes*. Most share too few, so their texts are never shuffled.
2. Blocking: documents of similar size that share a prefix shingle go to a *block* keyed by its
   most representative member. Near duplicates agree on that key, so a document is in few blocks.
3. Tiling: blocks are split into *tiles* of bounded size, and each is searched independently.
4. Second pass: step 3 connects most of a large block. Only the *unmatched* members outside its
   largest group are searched against the rest, so no link between groups is missed and no task
   processes a whole block.

:func:`similarity_join` returns the similar pairs themselves. It shares the first two steps, then
compares every partition of a block with every other.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from smeltery.llm.divide_skip import Tile
from smeltery.llm.shingles import (
    build_frequency_sketch,
    build_shingle_sets,
    get_sketch_slots,
)
from smeltery.llm.sieve import bloom_might_contain, sparse_join
from smeltery.llm.tasks import (
    map_batches,
    map_texts,
    repartition_small_input,
    quoted,
    rebatch_by_size,
    text_or_empty,
)
from smeltery.llm.words import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    sum_segments,
)
from smeltery.operators.components import connected_components
from smeltery.operators.skew import force_shuffle, repartition_for_fanout
from smeltery.runtime import (
    scratch_path,
    scratch_space,
    snapshot,
    snapshot_result,
    stored_at,
)

_PROFILE_SCHEMA = "size bigint, set_hash binary, name bigint, prefix array<bigint>"
# The prefix length and the required prefix overlap both grow by one per this many shingles.
_MARGIN = 32
# One in this many documents is replicated to a neighbouring tile to connect the two tiles.
_BRIDGE_MEMBERS = 8
# A large block of short texts is spread over this many tile columns, even if it would fit in one.
_GRID_COLUMNS = 16
_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria, plus tuning parameters that do not affect the result."""

    shingle_words: int = 5
    threshold: float = 0.8
    tile_documents: int = 96
    tile_shingles: int = 250_000
    sketch_bits: int = 22

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be in (0, 1]."
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


class SimilarityJoinResult(NamedTuple):
    """Join result in which documents with identical shingle sets form one equivalence class.

    ``documents`` has ``doc_id``, ``n_shingles``, ``class_id`` and ``n_links`` for each row. The
    class id is the smallest id in the class, and ``n_links`` counts the other similar rows,
    including exact duplicates. ``pairs`` has ``class_a``, ``class_b`` and ``similarity`` for each
    pair of similar classes, with the smaller id first.
    """

    documents: DataFrame
    pairs: DataFrame


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def _build_profiles(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute the ``size``, ``set_hash``, ``prefix`` and ``name`` of each row's shingle set.

    ``name`` is a hash of the set whose high bits encode the fraction of rare shingles, so the
    original tends to have the smallest value among its near duplicates.
    """
    shingle_words = settings.shingle_words
    ratio = settings.ratio
    sketch = build_frequency_sketch(
        repartition_small_input(docs), shingle_words, settings.sketch_bits
    )
    sketch_bc = docs.sparkSession.sparkContext.broadcast(sketch)

    def profile_batch(texts: pa.Array) -> tuple:
        shingles, offsets = build_shingle_sets(texts, shingle_words)
        sizes = np.diff(offsets)
        freq_levels = sketch_bc.value[get_sketch_slots(shingles, len(sketch_bc.value))]
        hashes = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        rarity = -(
            -127
            * sum_segments((freq_levels == 0).astype(np.int64), offsets)
            // np.maximum(sizes, 1)
        )
        set_keys = (
            rarity << 56
            | np.frombuffer(b"".join(hashes), np.int64)[::2] & (1 << 56) - 1
        )
        order = np.argsort(
            np.repeat(np.arange(len(sizes)) << 8, sizes) | freq_levels, kind="stable"
        )
        min_overlap = -(-sizes * ratio.numerator // ratio.denominator)
        prefix_lengths = np.minimum(sizes - min_overlap + 1 + sizes // _MARGIN, sizes)
        prefixes = shingles[order[concat_ranges(offsets[:-1], prefix_lengths)]].view(
            np.int64
        )
        return (
            sizes,
            hashes,
            set_keys,
            to_list_array(prefixes, sizes_to_offsets(prefix_lengths)),
        )

    return snapshot(
        map_texts(docs, profile_batch, _PROFILE_SCHEMA, ["doc_id"]), "profiles"
    )


def _skew_aware_join(
    df: DataFrame, summary: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to one summary row per key in a way that lets AQE split skewed keys."""
    renamed = summary.withColumnRenamed(join_key, "summary_key")
    return df.join(renamed, col(join_key) == force_shuffle("summary_key"), how).drop(
        "summary_key"
    )


def _find_shared_prefix_entries(
    profiles: DataFrame, copies: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return shared prefix shingles and their positions for distinct sets with enough of them."""
    doc_keys = ["doc_id", "name"]

    def explode_prefixes(df: DataFrame) -> DataFrame:
        entry = posexplode("prefix").alias("place", "shingle")
        return df.filter("doc_id IS NOT NULL").select(*doc_keys, "size", entry)

    counts = (
        explode_prefixes(sparse_join(profiles, copies, doc_keys, "left_anti"))
        .groupBy("shingle")
        .count()
    )
    shared_shingles = snapshot(counts.filter("count > 1").drop("count"), "repeated")
    entries = snapshot(
        explode_prefixes(profiles).filter(
            bloom_might_contain(shared_shingles, "shingle")
        ),
        "entries",
    )
    # Use the margin of the smallest set that could meet the threshold.
    margin = f"size * {ratio.numerator} div {ratio.denominator * _MARGIN}"
    candidates = entries.groupBy(*doc_keys, "size").count().filter(f"count > {margin}")
    return entries.join(
        candidates.join(copies, doc_keys, "left_anti"), doc_keys, "left_semi"
    )


def _build_blocks(profiles: DataFrame, copies: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the members of each ``block``, with one ``doc_id`` per distinct set."""

    def get_size_bucket(size: Column) -> Column:
        return floor(log(size) / max(-math.log(ratio), 0.05))

    # Positional filter: only shingles from the first shared one onward can overlap, which bounds
    # the size of a match. A pair is compared in the size bucket of its larger set.
    numerator = ratio.numerator
    denominator = ratio.denominator
    max_match_size = expr(
        f"(size - place) * {numerator + denominator} div {numerator} - size"
    ).alias("reach")
    size_buckets = sequence(
        get_size_bucket(col("size")), get_size_bucket(greatest("size", "reach"))
    )
    entries = snapshot(
        _find_shared_prefix_entries(profiles, copies, ratio)
        .select("*", max_match_size)
        .filter(f"reach * {denominator} >= size * {numerator}")
        .withColumn("class", explode(size_buckets))
        .select(
            "doc_id",
            "size",
            "name",
            "reach",
            xxhash64("shingle", "class").alias("list"),
        ),
        "entries",
    )
    list_stats = entries.groupBy("list").agg(
        F.min("name").alias("block"),
        F.max("name").alias("last"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    joined = _skew_aware_join(entries, list_stats.filter("block != last"), "list")
    members = joined.filter("reach >= smallest AND size <= farthest").groupBy(
        "block", "name", "size"
    )
    return members.agg(F.min("doc_id").alias("doc_id"))


def _partition_texts_by_tile(docs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Partition and sort texts by tile, with query documents last within each tile.

    Each row of ``assignments`` maps a ``doc_id`` and its ``group`` to an array of ``tiles`` in a
    ``block``. Each element is a struct of the tile ``number`` and an ``asks`` flag, which is true
    if the document is a query in that tile rather than only indexed.
    """
    candidate_docs = docs.filter(
        bloom_might_contain(assignments.select("doc_id"), "doc_id")
    ).distinct()
    tile_texts = assignments.join(candidate_docs, "doc_id").select(
        "block", "group", "text", inline("tiles")
    )
    return repartition_for_fanout(tile_texts, "block", "number").sortWithinPartitions(
        "block", "number", "asks"
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple]:
    """Yield each tile's group ids, query flags and shingle sets from batches sorted by tile."""

    def iter_members() -> Iterator[tuple]:
        for batch in rebatch_by_size(batches):
            shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
            columns = (
                batch[name].to_pylist() for name in ("block", "number", "group", "asks")
            )
            yield from zip(*columns, np.split(shingles, offsets[1:-1]))

    for _, tile in groupby(iter_members(), lambda member: member[:2]):
        yield tuple(zip(*tile))[2:]


def _find_connected_groups(
    docs: DataFrame, assignments: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Search each tile and return the edges (``a``, ``b``) between connected groups."""
    shingle_words = settings.shingle_words
    ratio = settings.ratio

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        edges = set()
        for groups, query_flags, sets in _iter_tiles(batches, shingle_words):
            if len(set(groups)) > 1:
                merged = Tile(sets, ratio).links(
                    np.array(groups), np.flatnonzero(query_flags).tolist()
                )
                edges.update(
                    edge for edge in zip(groups, merged.tolist()) if edge[0] != edge[1]
                )
            if len(edges) > _PAIRS_PER_BATCH:
                yield tuple(zip(*edges))
                edges = set()
        if edges:
            yield tuple(zip(*edges))

    return snapshot(
        map_batches(
            _partition_texts_by_tile(docs, assignments),
            search_tiles,
            "a bigint, b bigint",
        ),
        "links",
    )


def _find_similar_pairs(
    docs: DataFrame, assignments: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Search each tile and return the distinct hash pairs (``a``, ``b``) of similar sets."""
    shingle_words = settings.shingle_words
    ratio = settings.ratio

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pairs = []
        for _, query_flags, sets in _iter_tiles(batches, shingle_words):
            tile = Tile(sets, ratio)
            hashes = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            num_index_only = query_flags.count(False)
            for query in range(num_index_only, len(sets)):
                for set_id, similarity in tile.partners(query, num_index_only or query):
                    pairs.append((*sorted([hashes[query], hashes[set_id]]), similarity))
                if len(pairs) > _PAIRS_PER_BATCH:
                    yield tuple(zip(*pairs))
                    pairs = []
        if pairs:
            yield tuple(zip(*pairs))

    matches = map_batches(
        _partition_texts_by_tile(docs, assignments),
        search_tiles,
        "a binary, b binary, similarity double",
    )
    return snapshot(matches.filter("a != b").distinct(), "pairs")


def _make_tile_assignment(tile_id: Column, is_query: Column | bool) -> Column:
    return struct(tile_id.cast("bigint").alias("number"), lit(is_query).alias("asks"))


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _assign_initial_tiles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each member to one tile, a few to two, and the block's representative to all."""
    count = F.count("*")
    load = greatest(
        count / settings.tile_documents, F.sum("size") / settings.tile_shingles
    )
    num_tiles = ceil(least(load, count / 2))
    blocks = members.groupBy("block").agg(
        count.alias("count"), num_tiles.alias("parts")
    )
    primary_tile = pmod("name", "parts")
    tile_ids = (
        when(col("name") == col("block"), _index_sequence(col("parts")))
        .when(
            xxhash64("name") % _BRIDGE_MEMBERS == 0,
            array_distinct(array(primary_tile, floor(primary_tile / 2))),
        )
        .otherwise(array(primary_tile))
    )
    tiles = transform(tile_ids, lambda tile_id: _make_tile_assignment(tile_id, True))
    assignments = _skew_aware_join(members, blocks.filter("count > 1"), "block")
    return snapshot(
        assignments.withColumns({"group": col("doc_id"), "tiles": tiles}), "seats"
    )


def _assign_unmatched_tiles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign tiles that compare each unmatched member of a split block with all other members.

    The tiles form a grid: each member is indexed in one column, and each unmatched member (one
    outside the block's largest group) queries one row.
    """
    weight = F.sum(least("size", lit(settings.tile_shingles)))
    groups = members.groupBy("block", "parts", "group").agg(weight.alias("weight"))
    total_weight = F.sum("weight")
    largest_group = F.max(struct("weight", "group"))
    grid_width = greatest(
        total_weight / settings.tile_shingles, least(F.max("parts"), lit(_GRID_COLUMNS))
    )
    grids = groups.groupBy("block").agg(
        largest_group["group"].alias("main"),
        ceil((total_weight - largest_group["weight"]) / settings.tile_shingles).alias(
            "rows"
        ),
        ceil(grid_width).alias("columns"),
    )
    num_rows = col("rows")
    num_columns = col("columns")
    row = pmod("name", num_rows)
    column = pmod("name", num_columns)
    index_tiles = transform(
        _index_sequence(num_rows),
        lambda i: _make_tile_assignment(i * num_columns + column, False),
    )
    query_tiles = transform(
        _index_sequence(num_columns),
        lambda i: _make_tile_assignment(row * num_columns + i, True),
    )
    tiles = when(col("group") == col("main"), index_tiles).otherwise(
        concat(index_tiles, query_tiles)
    )
    assignments = _skew_aware_join(members, grids.filter(num_rows > 0), "block")
    return snapshot(assignments.withColumn("tiles", tiles), "seats")


def _assign_pairwise_tiles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign a tile to each partition of a block and to each pair of its partitions.

    Within a pair, the later partition queries the earlier one.
    """
    count = F.count("*")
    weight = F.sum(least("size", lit(settings.tile_shingles)))
    min_partitions = least(count / settings.tile_documents, lit(_GRID_COLUMNS))
    num_partitions = ceil(greatest(weight / settings.tile_shingles, min_partitions))
    blocks = members.groupBy("block").agg(
        count.alias("count"), num_partitions.alias("parts")
    )
    partition_id = pmod("name", "parts")

    def assign_pair_tile(other_id: Column) -> Column:
        tile_id = greatest(partition_id, other_id) * col("parts") + least(
            partition_id, other_id
        )
        return _make_tile_assignment(tile_id, partition_id >= other_id)

    tiles = transform(_index_sequence(col("parts")), assign_pair_tile)
    assignments = _skew_aware_join(members, blocks.filter("count > 1"), "block")
    return snapshot(
        assignments.withColumns({"group": col("doc_id"), "tiles": tiles}), "seats"
    )


def _map_to_component_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with the smallest id in its connected component."""
    joined = df.join(roots, col(column) == col("node"), "left")
    return joined.withColumn(column, coalesce("root", column)).drop("node", "root")


def _find_duplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return documents whose shingle set duplicates that of a smaller id, given as ``first``."""
    by_hash = profiles.filter("size > 0").groupBy("set_hash")
    id_ranges = by_hash.agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    copies = _skew_aware_join(
        profiles, id_ranges.filter("first < last"), "set_hash"
    ).filter("doc_id > first")
    return snapshot(copies.select("doc_id", "first", "name"), "copies")


def _compute_groups(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    profiles = _build_profiles(docs, settings)
    copies = _find_duplicate_sets(profiles)
    build_blocks = partial(_build_blocks, profiles, copies, settings.ratio)
    assignments = _assign_initial_tiles(
        snapshot_result(docs.sparkSession, build_blocks, "blocks"), settings
    )
    edges = _find_connected_groups(docs, assignments, settings).union(
        copies.drop("name")
    )
    roots = connected_components(edges, "a", "b")
    singletons = profiles.selectExpr(
        "doc_id", "size AS n_shingles", "doc_id AS component_id"
    )
    result = _map_to_component_roots(singletons, "component_id", roots)
    if (split_blocks := assignments.filter("parts > 1")).isEmpty():
        return result
    edges = _find_connected_groups(
        docs,
        _assign_unmatched_tiles(
            _map_to_component_roots(split_blocks, "group", roots), settings
        ),
        settings,
    )
    if edges.isEmpty():
        return result
    return _map_to_component_roots(
        result, "component_id", connected_components(edges, "a", "b")
    )


def _compute_similarities(
    docs: DataFrame, settings: JoinSettings
) -> SimilarityJoinResult:
    profiles = _build_profiles(docs, settings)
    build_blocks = partial(
        _build_blocks, profiles, _find_duplicate_sets(profiles), settings.ratio
    )
    assignments = _assign_pairwise_tiles(
        snapshot_result(docs.sparkSession, build_blocks, "blocks"), settings
    )
    doc_hashes = profiles.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size > 0 AND doc_id IS NOT NULL, set_hash, NULL) AS a",
    )
    by_hash = doc_hashes.filter("a IS NOT NULL").groupBy("a")
    classes = snapshot(
        by_hash.agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    )

    pairs = _find_similar_pairs(docs, assignments, settings)
    for side in "ab":
        pairs = _skew_aware_join(
            pairs, classes.toDF(side, f"class_{side}", f"rows_{side}"), side
        )
    pairs = snapshot(pairs, "pairs")
    match_counts = pairs.selectExpr("stack(2, a, rows_b, b, rows_a) AS (a, rows)")
    totals = (
        classes.unionByName(match_counts, allowMissingColumns=True)
        .groupBy("a")
        .agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))
    )
    return SimilarityJoinResult(
        _skew_aware_join(doc_hashes, totals, "a", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("first", "doc_id").alias("class_id"),
            coalesce(col("rows") - 1, lit(0)).alias("n_links"),
        ),
        pairs.select(
            least("class_a", "class_b").alias("class_a"),
            greatest("class_a", "class_b").alias("class_b"),
            "similarity",
        ),
    )


def similarity_join(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarityJoinResult:
    """Return all similar pairs of distinct shingle sets, and each row's class and link count.

    Similarity is defined as in :func:`near_duplicate_groups`. Exact duplicates are counted rather
    than expanded into pairs. A cluster of distinct near duplicates still produces quadratically
    many pairs, so prefer :func:`near_duplicate_groups` when groups are sufficient.

    A null or blank text forms its own class with no links. A row with a null id has no links and
    a null ``class_id``. Rows sharing an id are counted separately, and that id may identify one
    class per text. Other columns are ignored. Empty input produces empty results.
    """
    paths = [
        scratch_path(docs.sparkSession, name) for name in SimilarityJoinResult._fields
    ]
    with scratch_space(docs.sparkSession):
        return SimilarityJoinResult(
            *map(stored_at, _compute_similarities(_select_texts(docs), settings), paths)
        )


def near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Two documents are linked if the
    Jaccard similarity of their shingle sets meets the threshold, and ``component_id`` is the
    smallest id in the connected component. Nothing is sampled or capped. Shingles are compared by
    hash.

    A text shorter than a shingle yields one shingle. A null or blank text has no shingles or links.
    Rows sharing an id are treated as one document, linked through any of its texts. A row with a
    null id has no links and a null ``component_id``. Empty input produces an empty result.
    """
    texts = _select_texts(docs)
    return snapshot_result(
        docs.sparkSession, lambda: _compute_groups(texts, settings), "near-duplicates"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each group, plus all rows with a null id or no words.

    If several rows share that id, the one whose text sorts first is kept.
    """
    groups = near_duplicate_groups(docs, settings).filter("doc_id IS NOT NULL")
    row_counts = groups.groupBy("doc_id", "component_id").agg(
        count_if(col("n_shingles") > 0)
    )
    duplicates = row_counts.toDF("doc_id", "keep_id", "rows").filter(
        "doc_id != keep_id OR rows > 1"
    )
    duplicates = snapshot(duplicates, "verdicts")
    doc_id = col("doc_id").cast("bigint")
    is_candidate = bloom_might_contain(duplicates.select("doc_id"), doc_id)
    row_struct = struct(*map(quoted, docs.columns)).alias("whole")
    candidates = docs.filter(is_candidate).select(doc_id, row_struct)
    false_positives = candidates.join(duplicates, "doc_id", "left_anti")
    repeated_id_rows = candidates.join(
        duplicates.filter("doc_id = keep_id"), "doc_id", "left_semi"
    )
    deduplicated = repeated_id_rows.groupBy("doc_id").agg(
        min_by("whole", "whole.text").alias("whole")
    )
    return docs.filter(~is_candidate).union(
        false_positives.union(deduplicated).select("whole.*")
    )
