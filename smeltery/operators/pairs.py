"""Pair generation: members that co-occur in groups, and strings at edit distance 1."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    left,
    levenshtein,
    pmod,
    right,
    size,
    sort_array,
    xxhash64,
)

from smeltery.functions.logic import all_of, default_if_null
from smeltery.operators.checks import count_by
from smeltery.operators.history import top_per_key
from smeltery.operators.joins import join_groups
from smeltery.operators.skew import repartition_for_fanout
from smeltery.runtime import snapshot

CHUNK_SIZE = 1024


def _find_oversized_groups(
    members_df: DataFrame, group_col: str, chunk_size: int
) -> DataFrame | None:
    """Return the groups larger than one chunk with their ``row_count``, or ``None`` if none are."""
    sizes_df = snapshot(
        count_by(members_df, [group_col]).filter(col("row_count") > chunk_size)
    )
    return None if sizes_df.isEmpty() else sizes_df


def _generate_pairs_within_chunks(
    members_df: DataFrame, chunk_keys: Sequence[str], member_col: str
) -> DataFrame:
    sorted_members = sort_array(collect_list(member_col)).alias("these")
    return (
        repartition_for_fanout(members_df, *chunk_keys)
        .groupBy(*chunk_keys)
        .agg(sorted_members)
        .selectExpr(
            "these", "posexplode(slice(these, 1, size(these) - 1)) AS (place, first)"
        )
        .selectExpr("first", "explode(slice(these, place + 2, size(these))) AS second")
    )


def _generate_pairs_across_chunks(
    members_df: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    replicated_df = (
        members_df.groupBy(group_col, "chunks", "chunk")
        .agg(collect_list(member_col).alias("these"))
        .withColumn("partner", expr("explode(sequence(0, chunks - 1))"))
        .filter("partner != chunk")
        .withColumn("tile", sort_array(array("chunk", "partner")))
    )
    chunk_pairs = repartition_for_fanout(replicated_df, group_col, "tile").groupBy(
        group_col, "tile"
    )
    return (
        chunk_pairs.agg(collect_list("these").alias("sides"))
        .selectExpr("get(sides, 1) AS those", "explode(sides[0]) AS a")
        .selectExpr("a", "explode(those) AS b")
        .selectExpr("least(a, b) AS first", "greatest(a, b) AS second")
    )


def generate_pairs_within_groups(
    members_df: DataFrame, group_col: str, member_col: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Generate each pair of members, with ``first`` < ``second``, once per shared group.

    Use this when the pairs themselves are the result. ``members_df`` must have no duplicates or
    nulls. Large groups are hashed into chunks of about ``chunk_size``, and each pair of chunks is
    processed independently, so no task holds a whole group or emits all its pairs.
    """
    oversized_df = _find_oversized_groups(members_df, group_col, chunk_size)
    if oversized_df is None:
        return _generate_pairs_within_chunks(members_df, [group_col], member_col)
    num_chunks = default_if_null(ceil(col("row_count") / chunk_size), 1)
    chunked_df = join_groups(members_df, oversized_df, [group_col], "left").withColumns(
        {"chunks": num_chunks, "chunk": pmod(xxhash64(member_col), num_chunks)}
    )
    cross_chunk_df = _generate_pairs_across_chunks(
        chunked_df.filter("chunks > 1"), group_col, member_col
    )
    return _generate_pairs_within_chunks(
        chunked_df, [group_col, "chunk"], member_col
    ).unionByName(cross_chunk_df)


def find_frequent_pairs(
    members_df: DataFrame,
    group_col: str,
    member_col: str,
    min_support: int,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Find pairs (``first``, ``second``) whose ``shared`` group count is at least ``min_support``.

    ``members_df`` must have no duplicates or nulls. Prefix filtering gives exact counts without
    expanding a catch-all group into pairs: each member's ``min_support - 1`` largest oversized
    groups are excluded from candidate generation. The smallest group a frequent pair shares is
    excluded for neither member, so the pair is still found. The excluded groups are then checked
    for candidate pairs only.
    """
    members_df = members_df.select(
        col(group_col).alias("group"), col(member_col).alias("member")
    )
    is_frequent = col("shared") >= min_support

    def count_pairs(pairs_df: DataFrame) -> DataFrame:
        return pairs_df.groupBy("first", "second").agg(count("*").alias("shared"))

    oversized_df = _find_oversized_groups(members_df, "group", chunk_size)
    if oversized_df is None:
        return count_pairs(
            _generate_pairs_within_chunks(members_df, ["group"], "member")
        ).filter(is_frequent)

    oversized_members_df = snapshot(join_groups(members_df, oversized_df, ["group"]))
    largest_first = [desc("row_count"), "group"]
    excluded_df = top_per_key(
        oversized_members_df, ["member"], largest_first, min_support - 1, "rank"
    )
    prefix_df = snapshot(members_df.join(excluded_df, ["group", "member"], "left_anti"))
    candidates_df = count_pairs(
        generate_pairs_within_groups(prefix_df, "group", "member", chunk_size)
    )
    for side in ("first", "second"):
        excluded_groups_df = excluded_df.groupBy(col("member").alias(side)).agg(
            collect_list("group").alias(f"{side}_groups")
        )
        candidates_df = join_groups(candidates_df, excluded_groups_df, [side], "left")
    union_expr = (
        "array_union(coalesce(first_groups, array()), coalesce(second_groups, array()))"
    )
    candidates_df = candidates_df.selectExpr(
        "first", "second", "shared", f"{union_expr} AS groups"
    )

    probes_df = candidates_df.filter(
        col("shared") + size("groups") >= min_support
    ).select("first", "second", "shared", explode_outer("groups").alias("group"))
    for side in ("first", "second"):
        membership_df = oversized_members_df.selectExpr(
            "group", f"member AS {side}", f"true AS has_{side}"
        )
        probes_df = probes_df.join(membership_df, ["group", side], "left")
    total_support = expr("max(shared) + count_if(has_first AND has_second) AS shared")
    return probes_df.groupBy("first", "second").agg(total_support).filter(is_frequent)


def _build_segment_signatures(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    segments: int,
    length_deltas: Sequence[int],
) -> DataFrame:
    """Return one row per segment of each string, with a hash of the text outside that segment.

    Segment boundaries are those of a candidate whose length differs by each of ``length_deltas``.
    """
    length = F.length(text_col)
    candidate_lengths = array(*(length + delta for delta in length_deltas))
    segments_df = (
        repartition_for_fanout(df, xxhash64(*keys, text_col))
        .select(*keys, text_col, explode(candidate_lengths).alias("_length"))
        .filter("_length >= 0")
        .withColumn("_parts", expr(f"greatest(1, least({segments}, _length))"))
        .withColumn("_part", expr("explode(sequence(0, _parts - 1))"))
    )
    prefix = left(text_col, expr("int(bigint(_length) * _part DIV _parts)"))
    suffix = right(
        text_col, expr("int(_length - bigint(_length) * (_part + 1) DIV _parts)")
    )
    signature = xxhash64(*keys, "_length", "_part", prefix, suffix)
    return segments_df.select(*keys, text_col, signature.alias("_hash"))


def find_pairs_one_edit_apart(
    left_df: DataFrame,
    right_df: DataFrame | None,
    keys: Sequence[str],
    text_col: str,
    match_col: str,
    segments: int = 8,
) -> DataFrame:
    """Find the distinct pairs of strings that share ``keys`` and are at edit distance 1.

    The result has ``keys``, the left string as ``text_col`` and the right one as ``match_col``.
    An edit inserts, deletes or replaces one code point. With ``right_df=None``, ``left_df`` is
    self-joined and each pair is returned once.

    A single edit falls within one segment of the right string and leaves the rest unchanged.
    Joining on a hash of the rest finds every pair without comparing all strings for a key,
    and takes time linear in the string length.
    """
    probes_df = _build_segment_signatures(
        left_df, keys, text_col, segments, (-1, 0) if right_df is None else (-1, 0, 1)
    )
    aliases = {name: f"_right{name}" for name in (*keys, "_hash")}
    index_df = _build_segment_signatures(
        left_df if right_df is None else right_df, keys, text_col, segments, (0,)
    )
    index_df = index_df.withColumnsRenamed(aliases | {text_col: match_col})

    keys_match = all_of(col(name) == col(alias) for name, alias in aliases.items())
    if right_df is None:
        is_distinct_pair = (F.length(text_col) > F.length(match_col)) | (
            col(text_col) > col(match_col)
        )
    else:
        is_distinct_pair = col(text_col) != col(match_col)
    condition = (
        keys_match & is_distinct_pair & (levenshtein(text_col, match_col, 1) == 1)
    )
    # Force a sort-merge join: size estimates ignore exploded rows and could trigger a broadcast.
    return (
        probes_df.join(index_df.hint("merge"), condition)
        .select(*keys, text_col, match_col)
        .distinct()
    )
