"""Inner equi-joins with the warehouse's matching rules.

All joins here are inner: rows without a partner vanish. Keys compare
NULL-safe by default (a NULL key matches a NULL key), which Spark still plans
as a hash or sort-merge join. Non-key columns present on both sides get
``_x`` (left) and ``_y`` (right) suffixes so that no column is silently lost.

The joins themselves force no broadcast: Spark's planner broadcasts a side
only when its estimated size is below ``spark.sql.autoBroadcastJoinThreshold``
and otherwise shuffles, and adaptive execution re-plans from the real sizes.
``broadcast_if_small`` marks a lookup for broadcast after counting it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RIGHT_KEY = "__right_key"


def _suffix_clashes(left: DataFrame, right: DataFrame, keep: set[str]) -> tuple[DataFrame, DataFrame]:
    clash = (set(left.columns) & set(right.columns)) - keep
    if not clash:
        return left, right
    left = left.withColumnsRenamed({c: f"{c}_x" for c in clash})
    right = right.withColumnsRenamed({c: f"{c}_y" for c in clash})
    return left, right


def _match(left_key: Column, right_key: Column, null_safe: bool) -> Column:
    return left_key.eqNullSafe(right_key) if null_safe else left_key == right_key


def join_shared_key(left: DataFrame, right: DataFrame, on: str, *, null_safe: bool = True) -> DataFrame:
    """Inner join on a key both sides call ``on``, keeping one copy of the key."""
    right = right.withColumnRenamed(on, _RIGHT_KEY)
    left, right = _suffix_clashes(left, right, keep={on})
    joined = left.join(right, _match(left[on], right[_RIGHT_KEY], null_safe), "inner")
    return joined.drop(_RIGHT_KEY)


def join_mapped_key(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str, *, null_safe: bool = True
) -> DataFrame:
    """Inner join of ``left_on`` to a differently named ``right_on``, keeping both keys."""
    if left_on == right_on:
        raise ValueError("keys share a name; use join_shared_key")
    left, right = _suffix_clashes(left, right, keep={left_on, right_on})
    return left.join(right, _match(left[left_on], right[right_on], null_safe), "inner")


def flatten_hierarchy(
    table: DataFrame, parents: Sequence[tuple[DataFrame, str]], *, null_safe: bool = True
) -> DataFrame:
    """Flatten a lookup chain such as address -> city -> country.

    ``parents`` lists (parent table, key) from the nearest level outwards; each
    level is joined on its shared key, so a row missing any link is dropped.
    """
    for parent, key in parents:
        table = join_shared_key(table, parent, key, null_safe=null_safe)
    return table


def join_natural_key(
    table: DataFrame, dimension: DataFrame, attribute: str, key: str, *, null_safe: bool = True
) -> DataFrame:
    """Find a dimension's ``key`` by a non-unique text ``attribute``.

    The dimension is not deduplicated, so a row whose attribute matches k
    dimension rows comes out k times.
    """
    return join_shared_key(table, dimension.select(attribute, key), attribute, null_safe=null_safe)


def star_join(events: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]], *, null_safe: bool = True) -> DataFrame:
    """Attach dimension columns to an event table through a chain of inner joins.

    Each lookup is (table, left key, right key); equal names use
    ``join_shared_key`` and different names ``join_mapped_key``.
    """
    for table, left_on, right_on in lookups:
        if left_on == right_on:
            events = join_shared_key(events, table, left_on, null_safe=null_safe)
        else:
            events = join_mapped_key(events, table, left_on, right_on, null_safe=null_safe)
    return events


# Largest lookup, in rows, that is broadcast on a measured count. Lookups here
# are two or three numeric columns, so this bound keeps a broadcast near 50 MB.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when a count shows at most ``max_rows`` rows.

    Spark's own estimate for a join result multiplies its inputs' sizes, so
    small lookups built from joins would otherwise be shuffled together with
    the large table. Beyond the bound the lookup is returned unmarked and the
    planner (with adaptive execution) chooses a shuffle join.
    """
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup
