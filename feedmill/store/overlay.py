"""Track outdated rows of moved keys in a store layered over a base table from earlier runs.

Writers only index moves among the written rows. The base table has moves of its own, and a written
row may supersede a base row or be superseded by one. The base table and each written part are
immutable, so a reader computes the outdated rows once per part and caches them for later readers.

Like the buckets, the cache only reduces reads and can be deleted whenever no job is running.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.lookup import lookup
from feedmill.operators.novelty import prefilter_by_batch_keys
from feedmill.schemas import Columns
from feedmill.store.buckets import PartReaders, should_build_index
from feedmill.store.moves import find_previous_locations
from feedmill.store.table import Table

_EARLIER = "earlier"


@dataclass(frozen=True)
class Overlay:
    """A cache at ``path`` of outdated rows in the base table ``earlier`` and the written ``parts``.

    ``columns`` distinguish the versions of a ``key``, and ``place`` is a SQL expression over them
    that gives a version's location. ``earlier_around`` returns at least the base rows matching
    the given keys.
    """

    path: str
    columns: Columns
    key: Sequence[str]
    place: str
    earlier: DataFrame
    earlier_around: Callable[[DataFrame], DataFrame]
    parts: Callable[[], PartReaders]

    def is_due(self) -> bool:
        """Return whether caching is cheaper than a scan; false for small or rarely read tables."""
        base_cache = self._table(_EARLIER)
        return base_cache.exists() or should_build_index(self.earlier, base_cache.path)

    def without_outdated(self, df: DataFrame) -> DataFrame:
        """Drop rows that are not at their key's current location.

        Does not cover moves where both the outdated and the current row are in written parts.
        """
        outdated_dfs = [
            self._note(_EARLIER, lambda: self.earlier.select(*self.columns))
        ]
        for name, read_part in self.parts().items():
            outdated_dfs.append(
                self._note(name, partial(self._with_earlier_versions, read_part))
            )
        outdated_df = reduce(DataFrame.union, outdated_dfs)
        return lookup(df, outdated_df, list(self.columns), "left_anti").select(
            *df.columns
        )

    def _with_earlier_versions(self, read_part: Callable[[], DataFrame]) -> DataFrame:
        written_df = read_part().select(*self.columns)
        base_df = prefilter_by_batch_keys(
            self.earlier_around(written_df), written_df, self.key
        )
        return written_df.unionByName(base_df)

    def _note(self, name: str, read_versions: Callable[[], DataFrame]) -> DataFrame:
        cache_table = self._table(name)
        if not cache_table.exists():
            versions = read_versions()
            previous_locations = find_previous_locations(versions, self.key, self.place)
            with_location_df = versions.withColumn("place", F.expr(self.place))
            outdated_df = with_location_df.join(
                previous_locations, [*self.key, "place"], "left_semi"
            )
            cache_table.replace(outdated_df.select(*self.columns).distinct())
        return cache_table.read()

    def _table(self, name: str) -> Table:
        return Table(self.earlier.sparkSession, f"{self.path}/{name}", self.columns)
