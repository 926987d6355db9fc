"""An index of the few keys whose date or parent has changed, maintained on write.

A job reading three days of posts cannot rely on those partitions alone, because a later crawl may
have changed a post's date. This index avoids scanning all other partitions for newer versions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.lookup import lookup
from feedmill.operators.novelty import prefilter_by_batch_keys
from feedmill.sources import files
from feedmill.store.table import Table, get_batch_label, name_of

# Label for a batch whose keys are unique and new to the table family, and so cannot have moved.
NEW_KEYS = "new"


@dataclass(frozen=True)
class KeyMoveIndex:
    """An index, stored in ``table``, that maps each ``key`` to its previous locations.

    ``place`` is the SQL expression for a row's location. ``batches`` lists the table family's
    batches. ``versions`` returns the family's rows with ``crawled_at`` and the columns ``place``
    needs: either all rows, or at least those matching the given keys.

    The index is labelled with a fingerprint of the batches it covers. If a writer fails between
    writing data and updating the index, readers skip the stale index and the next writer
    rebuilds it.
    """

    table: Table
    key: Sequence[str]
    place: str
    batches: Callable[[], list[str]]
    versions: Callable[[DataFrame | None], DataFrame]

    def is_complete(self) -> bool:
        """Return whether the index is up to date."""
        fingerprint = self._state()
        return not fingerprint or [fingerprint] == [
            get_batch_label(batch) for batch in self.table.batches()
        ]

    def without_outdated(self, df: DataFrame) -> DataFrame:
        """Keep only rows at their key's current location. Requires ``is_complete``."""
        if not self._state():
            return df
        with_location_df = df.withColumn("place", F.expr(self.place))
        filtered_df = lookup(
            with_location_df, self.table.read(), [*self.key, "place"], "left_anti"
        )
        return filtered_df.select(*df.columns)

    def known(self) -> DataFrame | None:
        """Return the indexed moves to pass to ``note`` after a write, or ``None`` if stale."""
        if not self._state():
            return self.table.read_batches([])
        return self.table.read() if self.is_complete() else None

    def note(self, known_moves: DataFrame | None, written_df: DataFrame) -> None:
        """Update the index for the written keys, or rebuild it if ``known_moves`` is ``None``."""
        fingerprint, key = self._state(), list(self.key)
        if known_moves is None or len(self.batches()) == 1:
            previous_locations = find_previous_locations(
                self.versions(None), key, self.place
            )
        else:
            written_keys = written_df.select(*key).distinct()
            recomputed_df = find_previous_locations(
                prefilter_by_batch_keys(self.versions(written_keys), written_keys, key),
                key,
                self.place,
            )
            previous_locations = recomputed_df.join(
                written_keys, key, "left_semi"
            ).union(known_moves.join(written_keys, key, "left_anti"))
        self.table.replace(previous_locations, label=fingerprint)

    def _state(self) -> str:
        """Return a fingerprint of the batches that may have moved a key, or "" if none exist."""
        candidate_batches = [
            name_of(batch)
            for batch in self.batches()
            if get_batch_label(batch) != NEW_KEYS
        ]
        return files.derive_unique_name(*candidate_batches) if candidate_batches else ""


def find_previous_locations(
    versions: DataFrame, key: Sequence[str], location_expr: str
) -> DataFrame:
    """Return each key's distinct locations as ``place``, excluding that of its latest version."""
    with_location_df = versions.withColumn("place", F.expr(location_expr))
    sort_columns = dict.fromkeys(["crawled_at", *with_location_df.drop(*key).columns])
    moved_keys = (
        with_location_df.groupBy(*key)
        .agg(
            F.max(F.struct(*sort_columns))["place"].alias("now"),
            (F.min("place") != F.max("place")).alias("has_moved"),
        )
        .filter("has_moved")
    )
    locations = lookup(
        with_location_df.select(*key, "place").distinct(), moved_keys, key
    )
    return locations.filter("place != now").select(*key, "place")
