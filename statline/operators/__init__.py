"""DataFrame -> DataFrame operators."""

from .cleaning import (
    clean_rows,
    conform,
    conform_master,
    drop_if_present,
    drop_incomplete,
    exclude_values,
    move_first,
    null_sentinels,
    project,
    trim_headers,
)
from .components import connected_components, star_edges
from .ids import with_sequential_id
from .latest import earliest_per_key, latest_per_key
from .ranking import top_k_with_ties

__all__ = [
    "clean_rows",
    "conform",
    "conform_master",
    "connected_components",
    "drop_if_present",
    "drop_incomplete",
    "earliest_per_key",
    "exclude_values",
    "latest_per_key",
    "move_first",
    "null_sentinels",
    "project",
    "star_edges",
    "top_k_with_ties",
    "trim_headers",
    "with_sequential_id",
]
