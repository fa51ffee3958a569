"""Generic DataFrame operators used by the jobs."""

from .aggregates import ordered_concat, top_k_dense
from .hierarchy import Expansion, expand_paths, full_paths
from .maintenance import (
    check_foreign_key,
    constraint_violations,
    evolve_schema,
    first_rows,
    not_in,
    update_from_join,
    update_from_lookup,
    with_match_marker,
)
from .ranking import (
    attach_ranks,
    dense_rank_within,
    distinct_ranks,
    prefix_bucket,
    ranked_rows,
    row_numbers,
    time_bucket,
)

__all__ = [
    "ordered_concat",
    "top_k_dense",
    "Expansion",
    "expand_paths",
    "full_paths",
    "check_foreign_key",
    "constraint_violations",
    "evolve_schema",
    "first_rows",
    "not_in",
    "update_from_join",
    "update_from_lookup",
    "with_match_marker",
    "attach_ranks",
    "dense_rank_within",
    "distinct_ranks",
    "prefix_bucket",
    "ranked_rows",
    "row_numbers",
    "time_bucket",
]
