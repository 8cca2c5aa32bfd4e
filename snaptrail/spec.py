"""How a table is tracked: key columns, ignored columns and the comparison mode.

Every other column of the stored table that is not a key, not ignored and not one of the
two metadata columns is *tracked*: a difference there turns a matched pair into an update.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Operation code column: I (inserted), U (updated), D (deleted) or N (no change).
ROW_OPERN = "row_opern"
#: Effective date column: ISO date string of the row's last change; history partition column.
REC_EFF_DT = "rec_eff_dt"
METADATA_COLUMNS = (ROW_OPERN, REC_EFF_DT)

INSERTED, UPDATED, DELETED, UNCHANGED = "I", "U", "D", "N"
TAGS = (INSERTED, UPDATED, DELETED, UNCHANGED)

COMPARE_VALUES = "values"
COMPARE_MD5 = "md5"


class FeedSchemaError(ValueError):
    """A feed's columns do not match the stored table's business columns."""


class LoadRefused(RuntimeError):
    """A load was refused before anything was written (stale date or conflicting rerun)."""


@dataclass(frozen=True)
class ChangeSpec:
    """Keys, ignored columns and comparison mode of one tracked table.

    ``compare='values'`` treats a pair as unchanged when every tracked column is equal,
    NULL equal to NULL, arrays element by element. ``compare='md5'`` compares the legacy
    hash (MD5 of the non-NULL tracked values joined by a pipe), collisions included.
    """

    keys: tuple[str, ...]
    ignored: tuple[str, ...] = field(default=())
    compare: str = COMPARE_VALUES

    def __init__(self, keys, ignored=(), compare: str = COMPARE_VALUES):
        if isinstance(keys, str):
            keys = (keys,)
        if isinstance(ignored, str):
            ignored = (ignored,)
        keys = tuple(keys)
        if not keys:
            raise ValueError("a tracked table needs at least one key column")
        if compare not in (COMPARE_VALUES, COMPARE_MD5):
            raise ValueError(f"compare must be {COMPARE_VALUES!r} or {COMPARE_MD5!r}, not {compare!r}")
        object.__setattr__(self, "keys", keys)
        # Empty names are harmless placeholders for "nothing ignored".
        object.__setattr__(self, "ignored", tuple(c for c in ignored if c))
        object.__setattr__(self, "compare", compare)

    def business_columns(self, columns) -> list[str]:
        """Columns in their given order without the two metadata columns."""
        return [c for c in columns if c not in METADATA_COLUMNS]

    def tracked_columns(self, columns) -> list[str]:
        """Business columns that are neither keys nor ignored, in their given order."""
        skip = set(self.keys) | set(self.ignored) | set(METADATA_COLUMNS)
        return [c for c in columns if c not in skip]


def business_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in METADATA_COLUMNS])


def check_feed_schema(feed: DataFrame, stored_schema: T.StructType) -> None:
    """Raise :class:`FeedSchemaError` unless the feed has exactly the stored business columns.

    Names are compared exactly and types must be equal; order does not matter. A feed that
    already carries a metadata column is refused as well.
    """
    expected = {f.name: f.dataType for f in business_schema(stored_schema).fields}
    got = {f.name: f.dataType for f in feed.schema.fields}
    problems = []
    meta = sorted(set(got) & set(METADATA_COLUMNS))
    if meta:
        problems.append(f"feed carries metadata columns {meta}")
    extra = sorted(set(got) - set(expected) - set(METADATA_COLUMNS))
    if extra:
        problems.append(f"unexpected columns {extra}")
    missing = sorted(set(expected) - set(got))
    if missing:
        problems.append(f"missing columns {missing}")
    retyped = sorted(
        f"{n}: {got[n].simpleString()} instead of {t.simpleString()}"
        for n, t in expected.items()
        if n in got and got[n] != t
    )
    if retyped:
        problems.append(f"retyped columns {retyped}")
    if problems:
        raise FeedSchemaError("; ".join(problems))


def feed_schema_matches(feed: DataFrame, stored_schema: T.StructType) -> bool:
    try:
        check_feed_schema(feed, stored_schema)
    except FeedSchemaError:
        return False
    return True


def check_run_date(run_date: str) -> str:
    """Effective dates are ISO ``YYYY-MM-DD`` strings so that they sort as text."""
    try:
        parsed = _dt.date.fromisoformat(run_date)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"run date must be an ISO date YYYY-MM-DD, not {run_date!r}") from exc
    if parsed.isoformat() != run_date:
        raise ValueError(f"run date must be an ISO date YYYY-MM-DD, not {run_date!r}")
    return run_date
