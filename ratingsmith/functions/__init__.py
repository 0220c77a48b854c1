"""Column expressions and storage helpers shared by the operators."""

from ratingsmith.functions.columns import (
    INTERACTION_COLUMNS,
    any_null,
    dot,
    hash_bucket,
    is_complete,
    out_of_range,
)
from ratingsmith.functions.storage import checkpoint, new_work_dir, shared_root, stored

__all__ = [
    "INTERACTION_COLUMNS",
    "any_null",
    "checkpoint",
    "dot",
    "hash_bucket",
    "is_complete",
    "new_work_dir",
    "out_of_range",
    "shared_root",
    "stored",
]
