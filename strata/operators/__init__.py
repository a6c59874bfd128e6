"""DataFrame operators of the warehouse: deduplication, version history, surrogate
keys, size-checked joins, as-of and overlap joins, nearest vectors, data-quality checks and profiles."""

from strata.operators.dedup import latest_per_key
from strata.operators.history import (
    current_versions,
    largest_group,
    next_start_end_date,
    previous_version_values,
    version_end_dates,
)
from strata.operators.intervals import overlapping_pairs
from strata.operators.joins import (
    enrich_master,
    fits_broadcast,
    left_lookup,
    lookup_join,
    not_in,
    resolve_keys,
    unmatched_rows,
)
from strata.operators.keys import with_surrogate_key
from strata.operators.nearest import nearest_vectors
from strata.operators.profile import approx_key_cardinality
from strata.operators.quality import RowCheck, ValueCheck, check_summary

from strata.operators.running import latest_before, max_before

__all__ = [
    "RowCheck",
    "ValueCheck",
    "approx_key_cardinality",
    "check_summary",
    "current_versions",
    "enrich_master",
    "fits_broadcast",
    "largest_group",
    "latest_before",
    "latest_per_key",
    "left_lookup",
    "lookup_join",
    "max_before",
    "nearest_vectors",
    "next_start_end_date",
    "not_in",
    "overlapping_pairs",
    "previous_version_values",
    "resolve_keys",
    "unmatched_rows",
    "version_end_dates",
    "with_surrogate_key",
]
