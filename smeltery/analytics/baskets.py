"""Market basket analysis and product recommendations based on association rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from smeltery.functions.text import normalize_key
from smeltery.operators.history import top_per_key
from smeltery.operators.joins import join_groups
from smeltery.operators.numbering import add_surrogate_key
from smeltery.operators.pairs import find_frequent_pairs
from smeltery.operators.rows import drop_null_keys, project, union_all
from smeltery.operators.skew import repartition_by_row_count, find_hot_keys, repeat_rows
from smeltery.plans.gold import Star
from smeltery.runtime import snapshot

MIN_SHARED_ORDERS = 3

# Added to a product's order count, so that a few chance co-occurrences don't make a strong rule.
SMOOTHING_ORDER_COUNT = 10


class _Baskets:
    """The distinct products of each order."""

    def __init__(self, lines: DataFrame, order_col: str, product: Column):
        items = drop_null_keys(
            project(lines, basket=order_col, product=product), ["basket", "product"]
        )
        # Keeping a basket's rows adjacent improves compression in storage and in later shuffles.
        # Only hot-key orders are split across partitions, salted by product.
        (hot_keys,) = find_hot_keys(items, ["basket"])
        salt = (
            {"_share": when(hot_keys.hold("basket"), F.hash("product"))}
            if hot_keys
            else {}
        )
        deduped = (
            items.withColumns(salt)
            .repartition("basket", *salt)
            .distinct()
            .drop("_share")
        )
        self.items = snapshot(deduped.sortWithinPartitions("basket"))

    def count(self) -> Column:
        return self.items.agg(count_distinct("basket")).scalar()

    def per_product(self, key_col: str, count_col: str) -> DataFrame:
        return self.items.groupBy(col("product").alias(key_col)).agg(
            F.count("*").alias(count_col)
        )

    def pairs(self, min_orders: int) -> DataFrame:
        pairs = find_frequent_pairs(self.items, "basket", "product", min_orders)
        pairs = project(
            pairs, product_a="first", product_b="second", shared_orders="shared"
        )
        for side in "ab":
            counts = self.per_product(f"product_{side}", f"orders_{side}")
            pairs = join_groups(pairs, counts, [f"product_{side}"], "left")
        expected = col("orders_a").cast("double") * col("orders_b")
        observed = col("shared_orders").cast("double") * self.count()
        return pairs.withColumn("lift", observed / expected)


def find_frequent_product_pairs(
    sales: DataFrame, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their ``lift``."""
    return _Baskets(sales, "sls_ord_num", normalize_key("sls_prd_key")).pairs(
        min_orders
    )


def _build_association_rules(baskets: _Baskets) -> DataFrame:
    """Build ``because_of`` -> ``product`` rules, with their smoothed confidence as ``score``.

    Two products form a rule if they share at least :data:`MIN_SHARED_ORDERS` orders and have a
    lift above 1. A null ``because_of`` matches any order, so its score is overall popularity.
    """
    pairs = baskets.pairs(MIN_SHARED_ORDERS).filter("lift > 1")
    directed_rules = (
        struct(
            col(f"product_{lhs}").alias("because_of"),
            col(f"product_{rhs}").alias("product"),
            (
                col("shared_orders") / (col(f"orders_{lhs}") + SMOOTHING_ORDER_COUNT)
            ).alias("score"),
        )
        for lhs, rhs in ("ab", "ba")
    )
    popularity_rules = baskets.per_product("product", "orders").select(
        "product",
        (col("orders") / (baskets.count() + SMOOTHING_ORDER_COUNT)).alias("score"),
    )
    return union_all([pairs.select(inline(array(*directed_rules))), popularity_rules])


def _index_purchased_products(star: Star) -> tuple[DataFrame, DataFrame]:
    """Return order lines with an integer ``product`` id, and a lookup from id to ``number``.

    Dimension rows that share a product number all map to the smallest of their keys.
    """
    products = project(
        star.products, product_key="product_key", number=normalize_key("product_number")
    )
    product_index = snapshot(
        products.groupBy("number").agg(F.min("product_key").alias("product"))
    )
    aliases = join_groups(products, product_index, ["number"]).filter(
        "product_key != product"
    )
    lines = drop_null_keys(
        star.sales_with("customer_id", "product_number"), ["product_number"]
    )
    purchases = lines.join(
        snapshot(aliases.drop("number")), "product_key", "left"
    ).select(
        "order_number",
        "customer_id",
        coalesce("product", "product_key").alias("product"),
    )
    return snapshot(purchases), product_index


def _rank_association_rules(baskets: _Baskets, product_index: DataFrame) -> DataFrame:
    """Return the rules with their product numbers, ranked by descending score in ``rule``."""
    rules = _build_association_rules(baskets).withColumnRenamed("because_of", "given")
    for join_key, output_col in (
        ("product", "product_number"),
        ("given", "because_of"),
    ):
        number_lookup = project(
            product_index, **{join_key: "product", output_col: "number"}
        )
        rules = join_groups(rules, number_lookup, [join_key], "left")
    with_sort_key = rules.withColumn("weakness", -col("score")).drop("score")
    ranked = add_surrogate_key(
        with_sort_key, ["weakness", "product_number", "because_of"], "rule"
    )
    return ranked.withColumn("score", -col("weakness"))


def _shortlist_recommendations(
    antecedents: DataFrame, rules: DataFrame, limit: int
) -> DataFrame:
    """Select each customer's ``best`` candidates from the top ``limit`` rules per antecedent.

    ``open`` lists the antecedents whose next rule could still enter the shortlist. The purchased
    products in ``owned`` are retained only for customers with such an antecedent.
    """
    top_rules = top_per_key(rules, ["given"], ["rule"], limit + 1, "step")
    rule_lists = top_rules.groupBy("given").agg(
        collect_list(when(col("step") <= limit, struct("rule", "product"))).alias(
            "head"
        ),
        F.max(when(col("step") > limit, col("rule"))).alias("next_rule"),
    )
    rule_lists = rule_lists.selectExpr(
        "given", "head.rule", "head.product", "next_rule"
    )
    joined = repartition_by_row_count(
        join_groups(antecedents, rule_lists, ["given"], "left"),
        antecedents.count(),
        "customer_id",
    )
    next_rule = when(isnotnull("next_rule"), struct("given", "next_rule"))
    per_customer = joined.groupBy("customer_id").agg(
        collect_set("given").alias("owned"),
        sort_array(flatten(collect_list(arrays_zip("rule", "product")))).alias(
            "offers"
        ),
        collect_set(next_rule).alias("unread"),
    )
    unowned_sql = f"slice(array_except(offers.product, owned), 1, {limit})"
    best_sql = f"transform({unowned_sql}, one -> offers[int(array_position(offers.product, one)) - 1])"
    return (
        per_customer.withColumn("best", expr(best_sql))
        .withColumn("bar", get("best", limit - 1)["rule"])
        .withColumn(
            "open",
            expr("filter(unread, it -> bar IS NULL OR it.next_rule < bar).given"),
        )
        .selectExpr(
            "customer_id", "best", "open", "IF(size(open) > 0, owned, NULL) AS owned"
        )
    )


def _expand_recommendation_candidates(
    antecedents: DataFrame, owned: DataFrame, rules: DataFrame, limit: int
) -> DataFrame:
    """Return every rule for a customer's antecedents that could rank in their top ``limit``.

    A customer who owns ``n`` products can exclude at most ``n`` rules per antecedent, so reading
    the top ``limit + n`` is enough.
    """
    rule_ranges = rules.groupBy("given").agg(
        F.min("place").alias("top"), F.count("*").alias("size")
    )
    owned_counts = owned.groupBy("customer_id").agg(F.count("*").alias("owns"))
    customer_ranges = join_groups(antecedents, rule_ranges, ["given"])
    scan_ranges = join_groups(
        customer_ranges, owned_counts, ["customer_id"], "left"
    ).selectExpr(
        "customer_id", "top", f"least(size, {limit} + coalesce(owns, 0)) AS depth"
    )
    positions = repeat_rows(scan_ranges, "depth", "step").selectExpr(
        "customer_id", "top + step AS place"
    )
    return join_groups(positions, rules, ["place"]).select(
        "customer_id", "rule", "product"
    )


def recommend_products(star: Star, limit: int = 5) -> DataFrame:
    """Recommend the top ``limit`` products that each customer has not bought.

    A product's score comes from its strongest rule whose antecedent (``because_of``) the customer
    owns, or else from its popularity. The top rules per antecedent suffice for most customers.
    More rules are read wherever they could change the result, so it is exact. Hot-key customers
    are never aggregated in a single task: they skip the shortlist and use the expanded search.

    A rule needs :data:`MIN_SHARED_ORDERS` shared orders and a lift above 1. There is no minimum
    score.
    """
    purchases, product_index = _index_purchased_products(star)
    ranked = _rank_association_rules(
        _Baskets(purchases, "order_number", col("product")), product_index
    )
    # Rules with the same antecedent (`given`) get consecutive positions in `place`.
    rules = add_surrogate_key(
        ranked.select("given", "rule", "product"), ["given", "rule"], "place"
    )
    valid_purchases = drop_null_keys(purchases, ["customer_id"])
    antecedents = union_all(
        [
            valid_purchases.selectExpr("customer_id", "product AS given"),
            star.customers.select("customer_id"),
        ]
    )
    (hot_keys,) = find_hot_keys(antecedents, ["customer_id"])
    is_hot_key = hot_keys.hold("customer_id")
    hot_key_rows = antecedents.filter(is_hot_key).distinct()
    shortlists = snapshot(
        _shortlist_recommendations(antecedents.filter(~is_hot_key), rules, limit)
    )
    unresolved = shortlists.filter("size(open) > 0")

    def explode_and_union_hot_keys(array_col: str) -> DataFrame:
        return hot_key_rows.union(unresolved.select("customer_id", explode(array_col)))

    owned = (
        explode_and_union_hot_keys("owned")
        .filter("given IS NOT NULL")
        .toDF("customer_id", "product")
    )
    # Owned products get rule 0, which outranks every real rule and is filtered out below.
    candidates = [
        owned.withColumn("rule", lit(0)),
        unresolved.select("customer_id", inline("best")),
        _expand_recommendation_candidates(
            explode_and_union_hot_keys("open"), owned, rules, limit
        ),
    ]
    best_rules = (
        union_all(candidates)
        .groupBy("customer_id", "product")
        .agg(F.min("rule").alias("rule"))
    )
    unowned = best_rules.filter("rule > 0").drop("product")
    resolved = (
        shortlists.filter("size(open) = 0")
        .selectExpr("customer_id", "posexplode(best.rule) AS (step, rule)")
        .selectExpr("customer_id", "step + 1 AS rank", "rule")
    )
    top_rules = resolved.unionByName(
        top_per_key(unowned, ["customer_id"], ["rule"], limit, "rank")
    )
    recommendations = join_groups(top_rules, ranked, ["rule"])
    return recommendations.select(
        "customer_id", "rank", "product_number", "score", "because_of"
    )
