"""Bloom filter joins that avoid shuffling most of the corpus.

Results for a small fraction of documents need to be joined back to their texts. A regular join
would shuffle the whole corpus, and a broadcast of the results would grow with the corpus. A Bloom
filter of bounded size selects the rows that may match, and only those are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from smeltery.operators.bloom import bloom_might_contain


def sparse_join(
    docs: DataFrame, results: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join to stored results, shuffling only possible matches."""
    might_match = bloom_might_contain(results.select(*on), *on)
    joined = docs.filter(might_match).join(results, list(on), how)
    return docs.filter(~might_match).unionByName(joined, allowMissingColumns=True)
