"""Record linkage: propose a CRM customer for each ERP row whose cleaned id has no match.

Candidates are generated from ids. Each is weighted by a likelihood ratio (true match versus random
customer) based on two features: whether it has no row in that ERP table yet, and whether the
genders agree. Rows with no true match also get candidates, but these look like random customers.
That lets expectation-maximisation (EM) estimate, without labels, the fraction of rows in each
stratum that have a true match. The confidence is the posterior probability of the proposed match.
"""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    exp,
    expr,
    inline,
    lit,
    log,
    nullif,
    regexp_replace,
    struct,
    upper,
    when,
)

from smeltery.functions.logic import default_if_null
from smeltery.functions.text import UNKNOWN, decode
from smeltery.operators.joins import (
    flag_unmatched,
    join_groups,
    semi_join_groups,
    find_unmatched_rows,
)
from smeltery.operators.pairs import find_pairs_one_edit_apart
from smeltery.operators.rows import drop_null_keys, project, union_all, union_labelled
from smeltery.plans.silver import (
    DEMOGRAPHICS_PREFIX,
    ERP_GENDERS,
    demographics_id,
    location_id,
)
from smeltery.runtime import run_in_parallel, create_small_df, snapshot
from smeltery.schemas import BOOLEAN, DEMOGRAPHICS, DOUBLE, INT, LOCATIONS, TEXT, table
from smeltery.sources.tables import Tables

# Prior odds that a row has a true match, by type of candidate evidence.
EVIDENCE_WEIGHTS = {
    # Equal to a current or former customer number after stripping punctuation and prefixes.
    "same_number": 100.0,
    # The digits of the ERP id equal the customer id.
    "same_digits": 20.0,
    # One edit away from a current or former customer number.
    "one_edit": 0.5,
}
# Probabilities that the true match already has a row in the ERP table, or has a different gender.
ALREADY_LINKED_WEIGHT = 0.02
GENDER_MISMATCH_WEIGHT = 0.05

# Pseudo-count: the prior odds above count as this many rows.
_PRIOR_ROWS = 5
_EM_STEPS = 200
_MATCH_RATE_SCHEMA = table(
    table_name=TEXT, strength=DOUBLE, well_formed=BOOLEAN, crowding=INT, owned=DOUBLE
)

_ERP_TABLES = (DEMOGRAPHICS, LOCATIONS)
_ID_ALIAS_MARKER = "#"


def _normalize_customer_number(col_name: str) -> Column:
    """Uppercase an id and strip non-alphanumeric characters and leading demographics prefixes."""
    alphanumeric = regexp_replace(upper(col_name), r"[^\p{L}\p{N}]", "")
    unprefixed = regexp_replace(alphanumeric, f"^({DEMOGRAPHICS_PREFIX})++", "")
    return nullif(unprefixed, lit(""))


def _format_id_alias(numeric_id: Column) -> Column:
    """Format a numeric id as an alias that cannot collide with a normalized customer number."""
    return concat(lit(_ID_ALIAS_MARKER), numeric_id.cast("string"))


def _find_unmatched_erp_rows(bronze: Tables, customers: DataFrame) -> DataFrame:
    """Return the raw ERP rows that match no customer, with their gender where available."""
    gender = decode("gen", ERP_GENDERS)
    erp_dfs = {
        DEMOGRAPHICS: project(
            bronze.demographics, cid="cid", cleaned=demographics_id(), gen=gender
        ),
        LOCATIONS: project(
            bronze.locations, cid="cid", cleaned=location_id(), gen=lit(UNKNOWN)
        ),
    }
    unmatched = find_unmatched_rows(
        union_labelled("table_name", erp_dfs), "cleaned", customers, "cst_key"
    )
    return unmatched.select(
        "table_name", "cid", "gen", _normalize_customer_number("cid").alias("bare")
    )


def _build_customer_aliases(bronze: Tables, customers: DataFrame) -> DataFrame:
    """Return one row per customer and alias: its id and each current or former customer number."""
    numbers = project(
        bronze.customers, cst_id="cst_id", alias=_normalize_customer_number("cst_key")
    )
    by_number = customers.join(numbers.dropna().distinct(), "cst_id")
    return union_all(
        [by_number, customers.withColumn("alias", _format_id_alias(col("cst_id")))]
    )


def _generate_candidate_aliases(unmatched: DataFrame, aliases: DataFrame) -> DataFrame:
    """Generate every candidate ``alias`` and its ``evidence`` for each distinct unmatched row.

    Customer numbers are densely allocated, so each has dozens of neighbours one edit away. Fuzzy
    matching is therefore applied only to numbers that match no known alias.
    """
    search_keys = unmatched.select("table_name", "gen", "bare").dropna().distinct()
    digits = regexp_replace("bare", "[^0-9]", "").try_cast("bigint")
    unknown_numbers = find_unmatched_rows(
        search_keys.select("bare").distinct(), "bare", aliases, "alias"
    )
    known_numbers = project(
        aliases.filter(~col("alias").startswith(_ID_ALIAS_MARKER)), bare="alias"
    )
    fuzzy_matches = find_pairs_one_edit_apart(
        unknown_numbers, known_numbers.distinct(), [], "bare", "alias", segments=16
    )
    candidates_by_evidence = {
        "same_number": search_keys.withColumn("alias", col("bare")),
        "same_digits": search_keys.withColumn("alias", _format_id_alias(digits)),
        "one_edit": search_keys.join(fuzzy_matches, "bare"),
    }
    weighted = {
        evidence: df.withColumn("strength", lit(EVIDENCE_WEIGHTS[evidence]))
        for evidence, df in candidates_by_evidence.items()
    }
    return drop_null_keys(union_labelled("evidence", weighted), ["alias"])


def _select_best_customer_per_alias(
    aliases: DataFrame, missing_rates: Mapping[str, float]
) -> DataFrame:
    """Select the best customer per alias, ERP table and ERP gender, and sum the others' weights.

    Many customers may share a number. Aggregating here prevents fan-out in the join with the
    unmatched rows. ``missing_rates`` is the fraction of all customers without a row in each table.
    """

    def build_score_struct(name: str, gender: str) -> Column:
        weight = when(
            col(f"lacks_{name}"), (1 - ALREADY_LINKED_WEIGHT) / missing_rates[name]
        )
        weight = weight.otherwise(ALREADY_LINKED_WEIGHT / (1 - missing_rates[name]))
        if gender != UNKNOWN:
            when_same_gender = when(
                col("cst_gndr") == gender, 1 - GENDER_MISMATCH_WEIGHT
            )
            likelihood = when_same_gender.when(
                col("cst_gndr") == UNKNOWN, 0.5
            ).otherwise(GENDER_MISMATCH_WEIGHT)
            weight *= likelihood / 0.5
        return struct(
            lit(name).alias("table_name"), lit(gender).alias("gen"), weight.alias("fit")
        )

    genders = sorted({*ERP_GENDERS.values(), UNKNOWN})
    scores = [
        build_score_struct(LOCATIONS, UNKNOWN),
        *(build_score_struct(DEMOGRAPHICS, gender) for gender in genders),
    ]
    return (
        aliases.select("alias", "cst_id", "cst_key", inline(array(*scores)))
        .groupBy("alias", "table_name", "gen")
        .agg(
            expr("min(struct(-fit, cst_id, cst_key, fit)) AS best"),
            expr("sum(fit) - max(fit) AS rivals"),
            expr("count(*) AS holders"),
        )
        .select("*", "best.cst_id", "best.cst_key", "best.fit")
        .drop("best")
    )


def _estimate_match_rates(proposals: DataFrame) -> DataFrame:
    """Estimate, per stratum, the fraction of rows whose true match is a candidate (``owned``).

    Only a histogram of likelihood ratios is collected to the driver; the weights bound its size.
    """
    stratum_cols = _MATCH_RATE_SCHEMA.names[:-1]
    histograms = defaultdict(list)
    bins = proposals.groupBy(*stratum_cols, exp(F.round(log("ratio"), 1))).count()
    for *key, ratio, count in sorted(bins.collect()):
        histograms[tuple(key)].append((ratio, count))

    def fit_match_rate(prior_odds: float, histogram: list[tuple[float, int]]) -> float:
        ratios, counts = np.array(histogram).T
        rate = prior = prior_odds / (prior_odds + 1)
        for _ in range(_EM_STEPS):
            expected_matches = counts @ (rate * ratios / (rate * ratios + 1 - rate))
            rate = (expected_matches + _PRIOR_ROWS * prior) / (
                counts.sum() + _PRIOR_ROWS
            )
        return float(rate)

    rates = [
        (*key, fit_match_rate(key[1], histogram))
        for key, histogram in histograms.items()
    ]
    records = [dict(zip(_MATCH_RATE_SCHEMA.names, row, strict=True)) for row in rates]
    return create_small_df(proposals.sparkSession, records, _MATCH_RATE_SCHEMA)


def link_unmatched_erp_rows(bronze: Tables, silver: Tables) -> DataFrame:
    """Return each unmatched ERP row with its most likely customer, the evidence and a confidence.

    Rows with no candidate get a null customer and a confidence of 0.
    """
    customers = silver.customers.select("cst_id", "cst_key", "cst_gndr")
    for name in _ERP_TABLES:
        customers = flag_unmatched(
            customers, "cst_key", silver[name], "cid", f"lacks_{name}"
        )
    customers = snapshot(customers)
    rate_exprs = [
        f"(count_if(lacks_{name}) + 1) / (count(*) + 2) AS {name}"
        for name in _ERP_TABLES
    ]
    unmatched, aliases, missing_rates = run_in_parallel(
        customers.sparkSession,
        lambda: snapshot(_find_unmatched_erp_rows(bronze, customers)),
        lambda: snapshot(_build_customer_aliases(bronze, customers)),
        lambda: customers.selectExpr(*rate_exprs).first().asDict(),
    )
    candidate_aliases = snapshot(_generate_candidate_aliases(unmatched, aliases))
    best_per_alias = _select_best_customer_per_alias(
        semi_join_groups(aliases, candidate_aliases, ["alias"]), missing_rates
    )

    key_cols = ["table_name", "gen", "bare"]
    # An unknown customer's number is well-formed and has many neighbours, unlike many typos.
    same_format = (
        "regexp_replace(bare, '[0-9]', '0') = regexp_replace(alias, '[0-9]', '0')"
    )
    candidates = (
        candidate_aliases.join(best_per_alias, ["alias", "table_name", "gen"])
        .groupBy(*key_cols, "cst_id", "cst_key")
        .agg(
            expr("max_by(evidence, strength) AS evidence"),
            expr("max(strength) AS strength"),
            expr(f"bool_or({same_format}) AS well_formed"),
            expr("max(strength * fit) AS weight"),
            expr("sum(strength * rivals) AS rivals"),
            expr("max(strength) + sum(strength * (holders - 1)) AS ordinary"),
        )
    )
    proposals = snapshot(
        candidates.groupBy(*key_cols).agg(
            expr("min(struct(-weight AS weakness, cst_id, cst_key, evidence)) AS best"),
            expr("max(strength) AS strength"),
            expr("bool_or(well_formed) AS well_formed"),
            expr("int(log2(count(*))) AS crowding"),
            expr("max(weight) / sum(ordinary) AS best_ratio"),
            expr("sum(weight + rivals) / sum(ordinary) AS ratio"),
        )
    )
    scored = proposals.join(
        broadcast(_estimate_match_rates(proposals)), _MATCH_RATE_SCHEMA.names[:-1]
    )
    confidence = expr("round(owned * best_ratio / (owned * ratio + 1 - owned), 6)")
    return join_groups(unmatched, scored, key_cols, "left").select(
        "table_name",
        "cid",
        "best.cst_id",
        "best.cst_key",
        "best.evidence",
        default_if_null(confidence, 0.0).alias("confidence"),
    )
