"""Finds which columns could serve as the key of a source that comes without a documented one."""

from __future__ import annotations

from itertools import combinations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.functions.naming import col


def minimal_keys(rows: DataFrame, columns, by: str) -> DataFrame:
    """``(by, key_cols)``: for each value of ``by``, the smallest sets of ``columns`` that tell its rows apart.

    Rows equal in all columns count as one; NULL equals NULL. A single row needs no column. Single columns are tried
    first, then all columns but one: a set that repeats rules out every set within it, and a key every set around
    it, which leaves few of the sets between. Each size takes one aggregation.
    """
    columns = sorted(columns)
    distinct = rows.select(col(by), *map(col, columns)).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {r[0]: r["count"] for r in distinct.groupBy(col(by)).count().collect()}
        # All columns together tell distinct rows apart.
        unique = {group: [()] if size == 1 else [tuple(columns)] for group, size in sizes.items()}
        repeated = {group: [] for group in sizes}
        for size in sorted(range(1, len(columns)), key=lambda n: (n not in (1, len(columns) - 1), n)):
            open_ = {g: _undecided(columns, size, unique[g], repeated[g]) for g in sizes}
            with_repeats = _repeated_sets(distinct, columns, by, open_)
            for group, sets in open_.items():
                for s in sets:
                    (repeated if (group, s) in with_repeats else unique)[group].append(s)
    finally:
        distinct.unpersist()
    found = {group: [s for s in sets if not any(set(k) < set(s) for k in sets)] for group, sets in unique.items()}
    keys = [(group, list(key)) for group, sets in found.items() for key in sets]
    return rows.sparkSession.createDataFrame(keys, f"{by} {rows.schema[by].dataType.simpleString()}, key_cols array<string>")


def _undecided(columns: list[str], size: int, unique: list[tuple], repeated: list[tuple]) -> list[tuple]:
    """The sets of a size that neither hold a known key nor lie within a set that repeats."""
    # Where all columns but one repeat, that one is in every key.
    needed = {c for c in columns if any(len(r) == len(columns) - 1 and c not in r for r in repeated)}
    if size < len(needed) or any(set(k) <= needed for k in unique):
        return []
    sets = (tuple(sorted({*needed, *more})) for more in combinations([c for c in columns if c not in needed], size - len(needed)))
    return [s for s in sets if not any(set(k) <= set(s) for k in unique) and not any(set(s) <= set(r) for r in repeated)]


def _repeated_sets(distinct: DataFrame, columns: list[str], by: str, tried: dict) -> set[tuple]:
    """``(group, set of columns)`` for the sets with a repeated value, among those to try in each group."""
    sets, groups = sorted({s for sets in tried.values() for s in sets}), [g for g, sets in tried.items() if sets]
    if not sets:
        return set()
    part = distinct.where(col(by).isin([g for g in groups if g is not None]) | (col(by).isNull() if None in groups else F.lit(False)))
    names = {c: f"_v{i}" for i, c in enumerate(columns)}
    counted = part.toDF("_by", *names.values()).groupingSets([["_by", *(names[c] for c in s)] for s in sets], "_by", *names.values()).agg(F.count("*").alias("_n"), F.grouping_id().alias("_set"))
    # The grouping id has a bit for each column, the last one's lowest, set where the column is left out.
    ids = {sum(1 << i for i, c in enumerate(reversed(columns)) if c not in s): s for s in sets}
    return {(r[0], ids[r[1]]) for r in counted.where("_n > 1").select("_by", "_set").distinct().collect()}
