"""Tables that jobs bring up to date from newly arrived rows.

Each is an ordinary warehouse table. A run merges the new rows with the stored ones and
publishes the result, so a stopped run leaves the table as it was and can be repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import source_tag
from reelhouse.sinks.writes import Warehouse, default_warehouse

#: Column of the stored rows with the arrival time up to which they include the feed.
LOADED = "loaded_until"

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


class StoredTable:
    """A warehouse table that grows by merges; ``merge(stored, new)`` gives its rows after one (``stored`` is None at first)."""

    def __init__(self, warehouse: Warehouse, table: str, merge: Merge):
        self.warehouse, self.table, self.merge = warehouse, table, merge
        warehouse.ensure_schema()

    @classmethod
    def of_source(cls, spark, name: str, source_dir: str, merge: Merge) -> StoredTable:
        """The table ``name`` for one source folder, in the default warehouse."""
        return cls(default_warehouse(spark), f"{name}_of_{source_tag(source_dir)}", merge)

    def _stored(self) -> DataFrame | None:
        return self.warehouse.read(self.table) if self.warehouse.exists(self.table) else None

    def read(self) -> DataFrame | None:
        stored = self._stored()
        return None if stored is None else stored.drop(LOADED)

    def absorb(self, batch: DataFrame) -> DataFrame:
        """Merge a delivered batch, whatever its age; returns the stored rows."""
        self.warehouse.publish(self.table, self.merge(self.read(), batch))
        return self.read()

    def catch_up(self, feed: DataFrame, arrival: str = "last_update") -> DataFrame:
        """Merge the rows of ``feed`` that arrived since the last run; returns the stored rows.

        The arrival time reached is stored with the merged rows, in one step, so no row is merged twice.
        """
        stored = self._stored()
        reached = None if stored is None else stored.agg(F.max(LOADED)).first()[0]
        if reached is not None:
            feed = feed.where(F.col(arrival) > F.lit(reached.isoformat(sep=" ")).cast("timestamp_ntz"))
        newest = feed.agg(F.max(arrival)).first()[0]
        if newest is not None or stored is None:
            mark = F.lit(newest and newest.isoformat(sep=" ")).cast("timestamp_ntz")
            self.warehouse.publish(self.table, self.merge(self.read(), feed).withColumn(LOADED, mark))
        return self.read()
