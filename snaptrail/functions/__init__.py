"""Column-level building blocks: equality, the legacy hash, renaming, stamping and text forms."""

from snaptrail.functions.equality import all_equal, comparable, null_safe_equal
from snaptrail.functions.hashing import HASH_COLUMN, add_row_hash, row_hash_expr
from snaptrail.functions.naming import align_to_table, col, q, strip_column_suffix, suffix_columns
from snaptrail.functions.stamping import stamp_change_metadata

__all__ = [
    "HASH_COLUMN",
    "add_row_hash",
    "align_to_table",
    "all_equal",
    "col",
    "comparable",
    "null_safe_equal",
    "q",
    "row_hash_expr",
    "stamp_change_metadata",
    "strip_column_suffix",
    "suffix_columns",
]
