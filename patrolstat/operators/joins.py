"""Equi-joins with a caller-chosen strategy.

``auto`` leaves the choice to Catalyst and adaptive execution. The other hints name a
physical join. ``broadcast`` is honoured only after counting the side to be broadcast
against a row bound; beyond it the join falls back to a sort-merge join, so a growing
table can never exhaust executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_HINTS = ("auto", "broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_count(df: DataFrame, limit: int) -> int | None:
    """Row count of ``df`` if it is at most ``limit``, else None; reads at most limit+1 rows."""
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def bounded_rows(df: DataFrame, limit: int, order: str | None = None) -> list | None:
    """The rows of a small table (sorted by ``order``), or None if it has more than
    ``limit`` rows. One job; at most limit+1 rows ever reach the driver."""
    if order is not None:
        df = df.orderBy(order)
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def join_with_hint(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hint: str = "auto",
    broadcast_max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Joins ``left`` and ``right`` on shared key columns under a strategy hint.

    The hint never changes the rows, only the physical plan: ``broadcast`` gives a
    broadcast hash join of the checked right side, ``merge`` a sort-merge join,
    ``shuffle_hash`` a shuffled hash join and ``shuffle_replicate_nl`` a nested loop with
    the key equality as its condition.
    """
    if hint not in JOIN_HINTS:
        raise ValueError(f"join hint must be one of {JOIN_HINTS}, not {hint!r}")
    if hint == "auto":
        return left.join(right, on, how)
    if hint == "broadcast":
        if bounded_count(right, broadcast_max_rows) is not None:
            return left.join(F.broadcast(right), on, how)
        return left.join(right.hint("merge"), on, how)
    return left.join(right.hint(hint), on, how)
