"""Relational building blocks shared by the reports."""

from patrolstat.operators.aggregates import count_with_share, positions_within, rank_within, running_totals, top_k_within
from patrolstat.operators.joins import JOIN_HINTS, bounded_count, bounded_rows, join_with_hint
from patrolstat.operators.nearest import (
    nearest_site_by_key,
    site_pairs,
    ranked_site_pairs,
)

__all__ = [
    "JOIN_HINTS",
    "bounded_count",
    "bounded_rows",
    "count_with_share",
    "join_with_hint",
    "positions_within",
    "nearest_site_by_key",
    "rank_within",
    "running_totals",
    "ranked_site_pairs",
    "site_pairs",
    "top_k_within",
]
