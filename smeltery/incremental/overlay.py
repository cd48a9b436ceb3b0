"""A merge-on-read table that replaces groups of rows by key without rewriting the rest.

Updates are scattered across a table, so rewriting the affected files would rewrite nearly all
of it. Instead, each change is appended to an overlay with an increasing sequence number, so the
write size is proportional to the change. Reads resolve each group from its latest change,
falling back to the base. Once the overlay exceeds a set fraction of the base size, the next
change compacts the two.

A large base is pre-filtered with a Bloom filter on the requested keys before it is joined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from smeltery.operators.bloom import bloom_might_contain
from smeltery.operators.joins import join_groups, semi_join_groups, anti_join_groups
from smeltery.operators.rows import union_all
from smeltery.sources.store import Contents, TableStore

COMPACTION_RATIO = 0.25

# Up to this size, joining the whole base is faster than building a Bloom filter.
SMALL_BASE_BYTES = 8 << 20


class OverlayTable:
    """A stored table, identified by ``name``, updated in groups of rows with the same ``keys``.

    Write methods return staged changes that the caller must commit along with any other tables.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        compaction_share: float = COMPACTION_RATIO,
    ):
        self._store = store
        self._base = name
        self._overlay = f"{name}_overlay"
        self._keys = keys
        self._compaction_share = compaction_share

    @property
    def exists(self) -> bool:
        return self._base in self._store.tables

    def rows(self) -> DataFrame:
        """Return the table's committed rows."""
        return self._rows(None)

    def rows_of(self, groups: DataFrame) -> DataFrame:
        """Return the committed rows whose keys appear in ``groups``."""
        return self._rows(groups)

    def _rows(self, groups: DataFrame | None) -> DataFrame:
        """Merge base and overlay, filtering the base first so most of its rows skip the join."""

        def filter_to_groups(rows: DataFrame) -> DataFrame:
            return (
                rows if groups is None else semi_join_groups(rows, groups, self._keys)
            )

        base = self._store.read(self._base)
        if groups is not None:
            base = filter_to_groups(base.filter(self._may_be_in(groups)))
        if not self._store.tables[self._overlay].folders:
            return base
        overlay = self._store.read(self._overlay)
        changes = filter_to_groups(overlay)
        latest_versions = changes.groupBy(*self._keys).agg(
            F.max("change_no").alias("change_no")
        )
        changes = join_groups(
            changes, latest_versions, [*self._keys, "change_no"], "left_semi"
        )
        upserts = changes.filter("is_row").drop("is_row", "change_no")
        maybe_changed = self._may_be_in(overlay) if groups is None else lit(True)
        unchanged = anti_join_groups(base.filter(maybe_changed), overlay, self._keys)
        return base.filter(~maybe_changed).unionByName(unchanged).unionByName(upserts)

    def _may_be_in(self, groups: DataFrame) -> Column:
        """Return a predicate matching all base rows with keys in ``groups``, plus false positives."""
        if self._store.size(self._base) <= SMALL_BASE_BYTES:
            return lit(True)
        base_schema = self._store.tables[self._base].schema
        # Skip the Bloom filter on a type mismatch: equal values of different types hash differently.
        if any(
            groups.schema[key].dataType != base_schema[key].dataType
            for key in self._keys
        ):
            return lit(True)
        return bloom_might_contain(groups.select(*self._keys), *self._keys)

    def replace_all(self, rows: DataFrame) -> dict[str, Contents]:
        """Overwrite the entire table and clear the overlay."""
        base = self._store.write(self._base, rows)
        return {self._base: base, self._overlay: Contents(base.schema)}

    def replace_groups(
        self, groups: DataFrame, rows: DataFrame, may_vanish: bool = False
    ) -> dict[str, Contents]:
        """Replace the stored rows whose keys appear in ``groups`` with ``rows``.

        Each group must have a row in ``rows`` unless ``may_vanish`` is set, in which case groups
        with no replacement rows are deleted.
        """
        if not self.exists:
            return self.replace_all(rows)
        store = self._store
        if store.size(self._overlay) > self._compaction_share * store.size(self._base):
            unchanged = anti_join_groups(self.rows(), groups, self._keys)
            return self.replace_all(unchanged.unionByName(rows))

        parts = [rows.withColumn("is_row", lit(True))]
        if may_vanish:
            parts.append(
                groups.select(*self._keys).distinct().withColumn("is_row", lit(False))
            )
        change = union_all(parts).withColumn("change_no", lit(store.version + 1))
        # Rebalance to avoid writing a small change as many tiny files.
        return {
            self._overlay: store.write_more(self._overlay, change.hint("rebalance"))
        }
