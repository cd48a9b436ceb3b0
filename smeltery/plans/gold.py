"""Build the star schema: two dimensions with consecutive surrogate keys, and the sales fact.

Nothing is deduplicated here. A duplicate ERP id or category id fans out the dimension row and
therefore its fact rows; the gold quality suite reports these cases.

Persisted silver tables (``stored``) are cheap to count, so large ones are joined in buckets.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from smeltery import schemas
from smeltery.functions.text import coalesce_known
from smeltery.operators.buckets import Bulk
from smeltery.operators.joins import (
    enrich,
    find_hot_business_keys,
    lookup,
    resolve_keys,
)
from smeltery.operators.numbering import add_surrogate_key, add_unique_key
from smeltery.operators.rows import filter_current_rows, project
from smeltery.runtime import run_in_parallel
from smeltery.sources.store import TableStore
from smeltery.sources.tables import Tables

FACT_COLUMNS = tuple(schemas.GOLD[schemas.FACT_SALES].names)

# The CRM is the source of truth for gender; the ERP is the fallback.
GENDER_SOURCES = ("cst_gndr", "gen")


def build_customer_members(silver: Tables, stored: bool = False) -> DataFrame:
    """Enrich CRM customers with ERP attributes to build dimension rows without surrogate keys."""
    columns = [*schemas.BRONZE[schemas.CUSTOMERS].names, "bdate", "gen", "cntry"]
    joined = enrich(
        silver.customers,
        "cst_key",
        [
            (silver.demographics, "cid", ["bdate", "gen"]),
            (silver.locations, "cid", ["cntry"]),
        ],
        Bulk.of(silver.customers, columns) if stored else None,
    )
    return project(
        joined,
        customer_id="cst_id",
        customer_number="cst_key",
        first_name="cst_firstname",
        last_name="cst_lastname",
        country="cntry",
        marital_status="cst_marital_status",
        gender=coalesce_known(GENDER_SOURCES),
        birthdate="bdate",
        create_date="cst_create_date",
    )


def dim_customers(
    silver: Tables, sequential_keys: bool = True, stored: bool = False
) -> DataFrame:
    """Build the customer dimension with sequential keys by customer id, or arbitrary unique keys."""
    members = build_customer_members(silver, stored)
    if not sequential_keys:
        return add_unique_key(members, "customer_key")
    return add_surrogate_key(members, ["customer_id"], "customer_key")


def build_product_members(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Join current product versions to categories to build dimension rows without surrogate keys."""
    current_products = filter_current_rows(products, "prd_end_dt")
    return project(
        lookup(
            current_products,
            "cat_id",
            categories,
            "id",
            ["cat", "subcat", "maintenance"],
        ),
        product_id="prd_id",
        product_number="prd_key",
        product_name="prd_nm",
        category_id="cat_id",
        category="cat",
        subcategory="subcat",
        maintenance="maintenance",
        cost="prd_cost",
        product_line="prd_line",
        start_date="prd_start_dt",
    )


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension with surrogate keys ordered by start date and product number."""
    members = build_product_members(products, categories)
    return add_surrogate_key(members, ["start_date", "product_number"], "product_key")


def _join_sales_dimensions(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    bulk: Bulk | None = None,
) -> DataFrame:
    """Rename cleaned sales columns to match the fact schema and join both dimensions."""
    order_lines = sales.withColumnsRenamed(
        {
            "sls_ord_num": "order_number",
            "sls_order_dt": "order_date",
            "sls_ship_dt": "shipping_date",
            "sls_due_dt": "due_date",
            "sls_sales": "sales_amount",
            "sls_quantity": "quantity",
            "sls_price": "price",
        }
    )
    # Join products first so the second shuffle carries the surrogate key, not the product number.
    # Joining customers last also co-locates each order's lines, which improves compression.
    return resolve_keys(
        order_lines,
        [
            ("sls_prd_key", products, "product_number"),
            ("sls_cust_id", customers, "customer_id"),
        ],
        bulk,
    )


def fact_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *extra_columns: str,
    stored: bool = False,
) -> DataFrame:
    """Add customer and product surrogate keys to cleaned order lines. ``sales`` may be a stream.

    Each line joins to the current product version, regardless of its order date. Unmatched
    lines are kept with a null key.
    """
    columns = [*FACT_COLUMNS, *extra_columns]
    bulk = Bulk.of(sales, columns, ["order_date", "order_number"]) if stored else None
    return _join_sales_dimensions(sales, customers, products, bulk).select(columns)


@dataclass(frozen=True)
class Star:
    """Both dimensions and the order lines from a single load, with consistent surrogate keys.

    ``lines`` holds the fact columns and may already include dimension attributes. When
    ``just_built`` is true, its foreign keys were resolved against these same dimensions.
    """

    customers: DataFrame
    products: DataFrame
    lines: DataFrame
    just_built: bool = False

    @classmethod
    def build(cls, silver: Tables, sequential_customer_keys: bool = True) -> "Star":
        """Build the dimensions eagerly and the fact lazily.

        Reports that omit the customer key can disable ``sequential_customer_keys`` to skip a sort.
        """
        customers, products, sales = run_in_parallel(
            silver.categories.sparkSession,
            lambda: dim_customers(silver, sequential_customer_keys),
            lambda: build_dim_products(silver.products, silver.categories),
            lambda: silver.sales,
        )
        return cls(
            customers,
            products,
            _join_sales_dimensions(sales, customers, products),
            just_built=True,
        )

    @classmethod
    def read(cls, gold: TableStore) -> "Star":
        """Read the most recently published star schema."""
        table_names = (schemas.DIM_CUSTOMERS, schemas.DIM_PRODUCTS, schemas.FACT_SALES)
        return cls(*map(gold.read, table_names))

    @property
    def sales(self) -> DataFrame:
        """The sales fact table."""
        return self.lines.select(*FACT_COLUMNS)

    def sales_with(self, *attributes: str) -> DataFrame:
        """Return the fact with the given dimension attributes, joining only for missing ones."""
        enriched = self.lines
        for dimension, key in (
            (self.customers, "customer_key"),
            (self.products, "product_key"),
        ):
            available_columns = set(dimension.columns) - set(enriched.columns)
            if lookup_columns := [
                name for name in attributes if name in available_columns
            ]:
                (hot_keys,) = find_hot_business_keys(self.lines, key)
                bulk = Bulk.of(self.lines, [*FACT_COLUMNS, *attributes])
                enriched = lookup(
                    enriched,
                    key,
                    dimension,
                    key,
                    lookup_columns,
                    few_matches=True,
                    crowds=hot_keys,
                    bulk=bulk,
                )
        return enriched.select(*FACT_COLUMNS, *attributes)
