"""Test that results are unaffected by task failures and the loss of intermediate data."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from smeltery.operators.numbering import add_surrogate_key
from smeltery.plans.gold import Star
from smeltery.plans.silver import build_silver_tables
from smeltery.queries.inputs import AS_OF
from smeltery.schemas import SALES
from smeltery.sources.tables import Tables, read_sources
from tests.support import to_multiset, run_reference_sql


def inject_task_failures(tables: Tables) -> Tables:
    """Wrap the tables so the first attempt to read each partition fails after yielding its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("An executor loss made up for the test")

    def open_table(name: str) -> DataFrame:
        return tables[name].mapInArrow(fail_first_attempt, tables[name].schema)

    return Tables(open_table)


def test_surrogate_keys_are_correct_after_task_retries(spark, awkward_folder):
    star = Star.build(
        build_silver_tables(
            inject_task_failures(read_sources(spark, awkward_folder)), AS_OF
        )
    )
    assert to_multiset(star.sales) == to_multiset(
        run_reference_sql(awkward_folder, "fact_sales")
    )


def test_surrogate_keys_are_not_recomputed_from_input(spark, tmp_path):
    path = str(tmp_path / "input")
    spark.range(50).write.parquet(path)
    keyed_df = add_surrogate_key(spark.read.parquet(path), ["id"], "key")
    spark.range(7, 9).write.mode("overwrite").parquet(path)
    assert to_multiset(keyed_df) == to_multiset((n + 1, n) for n in range(50))
