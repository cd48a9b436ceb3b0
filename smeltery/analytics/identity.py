"""Identity resolution: find the customer ids that belong to the same person.

Two ids match if they have the same customer number, or if they share a birth date and their
names are at most one edit apart.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    lower,
    struct,
    when,
)

from smeltery.functions.logic import default_if_null
from smeltery.functions.text import is_blank, normalize_key
from smeltery.operators.components import connected_components
from smeltery.operators.joins import join_groups, lookup
from smeltery.operators.pairs import (
    find_pairs_one_edit_apart,
    generate_pairs_within_groups,
)
from smeltery.operators.rows import drop_null_keys, project, union_all
from smeltery.runtime import snapshot
from smeltery.sources.tables import Tables


def _get_identity_attributes(silver: Tables) -> DataFrame:
    """Return the customer number and name for each id and birth date. Unknown values are null."""
    has_full_name = (col("cst_firstname") != "") & (col("cst_lastname") != "")
    customers = project(
        silver.customers,
        cst_id="cst_id",
        number=when(~is_blank("cst_key"), normalize_key("cst_key")),
        name=when(
            has_full_name, lower(concat_ws(" ", "cst_firstname", "cst_lastname"))
        ),
        cst_key="cst_key",
    )
    birth_dates = (
        project(silver.demographics, cid=normalize_key("cid"), bdate="bdate")
        .dropna()
        .distinct()
    )
    identities = lookup(
        customers, "cst_key", birth_dates, "cid", ["bdate"], few_matches=True
    )
    return snapshot(identities.drop("cst_key"))


def _find_match_sets(identities: DataFrame) -> DataFrame:
    """Return sets of two or more mutually matching ids as ``match``, ``cst_id``, ``first_id``.

    The ids in a set share a customer number, a birth date and name, or a birth date and either
    of two names one edit apart. Sets grow linearly with the number of ids, whereas pairs would
    grow quadratically, and each distinct name is compared only once.
    """
    matchable = drop_null_keys(identities, ["bdate", "name"]).select(
        "cst_id", "bdate", "name"
    )
    similar_names = find_pairs_one_edit_apart(
        matchable.drop("cst_id").distinct(), None, ["bdate"], "name", "near_name"
    )
    spellings = similar_names.select(
        "*", explode(array("name", "near_name")).alias("spelling")
    )
    members = union_all(
        [
            drop_null_keys(identities, ["number"])
            .select("cst_id", "number")
            .distinct(),
            matchable,
            matchable.withColumnRenamed("name", "spelling").join(
                spellings, ["bdate", "spelling"]
            ),
        ]
    ).select(struct("number", "bdate", "name", "near_name").alias("match"), "cst_id")
    members = snapshot(members)
    match_sets = (
        members.groupBy("match")
        .agg(F.min("cst_id").alias("first_id"), count("*").alias("size"))
        .filter("size > 1")
    )
    return join_groups(members, match_sets.drop("size"), ["match"])


def find_duplicate_pairs(silver: Tables) -> DataFrame:
    """Return each pair of matching ids, with the flags ``same_number`` and ``similar_person``."""
    members = snapshot(
        _find_match_sets(_get_identity_attributes(silver)).select(
            "match",
            struct("cst_id", isnotnull("match.number").alias("by_number")).alias("id"),
        )
    )
    pairs = generate_pairs_within_groups(members, "match", "id")
    return pairs.groupBy(
        col("first.cst_id").alias("cst_id_a"), col("second.cst_id").alias("cst_id_b")
    ).agg(
        bool_or("first.by_number").alias("same_number"),
        bool_or(~col("first.by_number")).alias("similar_person"),
    )


def resolve_identities(silver: Tables) -> DataFrame:
    """Map each id to the smallest id in its connected component, with the component's size.

    Linking each id to the smallest in its match set gives the same components without
    generating all pairs.
    """
    identities = _get_identity_attributes(silver)
    roots = connected_components(_find_match_sets(identities), "cst_id", "first_id")
    sizes = roots.groupBy("root").agg((count("*") + 1).alias("size"))
    linked = union_all(
        [join_groups(roots, sizes, ["root"]), sizes.selectExpr("root AS node", "*")]
    )
    ids = identities.select("cst_id").distinct()
    return project(
        ids.join(linked, col("cst_id") == col("node"), "left"),
        cst_id="cst_id",
        master_id=coalesce("root", "cst_id"),
        group_size=default_if_null("size", 1),
    )
