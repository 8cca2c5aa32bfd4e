"""Column renaming and alignment helpers that survive awkward names (dots, suffix look-alikes)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrail.spec import METADATA_COLUMNS


def q(name: str) -> str:
    """Back-quote a column name so dots and other characters are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def suffix_columns(df: DataFrame, alias: str, keys) -> DataFrame:
    """Append ``_<alias>`` to every column except the keys and the metadata columns."""
    keep = set(keys) | set(METADATA_COLUMNS)
    return df.select(
        *[col(c) if c in keep else col(c).alias(f"{c}_{alias}") for c in df.columns]
    )


def strip_column_suffix(df: DataFrame, alias: str) -> DataFrame:
    """Remove ``_<alias>`` from names that end with it, once; other names stay as they are."""
    suffix = f"_{alias}"
    return df.select(*[col(c).alias(c.removesuffix(suffix)) for c in df.columns])


def align_to_table(df: DataFrame, target_columns) -> DataFrame:
    """Keep only the target's columns, in the target's order (helper columns are dropped)."""
    missing = [c for c in target_columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are missing for the target table")
    return df.select(*[col(c) for c in target_columns])
