"""Customer entity resolution and record linkage queries."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.analytics import identity, linking
from smeltery.queries.inputs import build_layers, build_silver


def duplicate_customer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find ID pairs with the same customer number, or the same birth date and a similar name."""
    return identity.find_duplicate_pairs(build_silver(spark, folder))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign one master ID per person using the transitive closure of matching pairs."""
    return identity.resolve_identities(build_silver(spark, folder))


def link_unmatched_erp_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Link each unmatched ERP row to the most likely CRM customer, with a confidence score."""
    return linking.link_unmatched_erp_rows(*build_layers(spark, folder))
