"""snaptrail: change detection between full table extracts, and type-4 dimension tables.

Given a stored snapshot and a new complete extract, snaptrail labels every row inserted (I),
updated (U), deleted (D) or unchanged (N), appends the changes to a date-partitioned history
table and replaces the snapshot. Everything runs as Spark DataFrame plans.
"""

from snaptrail.operators.classify import SkewPolicy, change_set, classify, filter_live_changes, next_snapshot
from snaptrail.spec import ChangeSpec, FeedSchemaError, LoadRefused

__all__ = [
    "ChangeSpec",
    "FeedSchemaError",
    "LoadRefused",
    "SkewPolicy",
    "change_set",
    "classify",
    "filter_live_changes",
    "next_snapshot",
]
