"""NULL-safe equality of column values, arrays element by element, maps as sorted entries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return False


def comparable(column: Column, dtype: T.DataType) -> Column:
    """An expression Spark can compare with ``<=>``.

    Maps are not comparable in Spark, so a top-level map becomes its entries sorted by key.
    Maps nested inside arrays or structs are refused rather than compared wrongly.
    """
    if isinstance(dtype, T.MapType):
        if _has_map(dtype.keyType) or _has_map(dtype.valueType):
            raise TypeError(f"cannot compare nested map type {dtype.simpleString()}")
        return F.array_sort(F.map_entries(column))
    if _has_map(dtype):
        raise TypeError(f"cannot compare type with a nested map {dtype.simpleString()}")
    return column


def null_safe_equal(left: Column, right: Column, dtype: T.DataType) -> Column:
    """True when both values are equal or both NULL; arrays compare element by element."""
    return comparable(left, dtype).eqNullSafe(comparable(right, dtype))


def all_equal(pairs) -> Column:
    """AND of :func:`null_safe_equal` over ``(left, right, dtype)`` triples; TRUE when empty."""
    conds = [null_safe_equal(a, b, t) for a, b, t in pairs]
    if not conds:
        return F.lit(True)
    return reduce(lambda x, y: x & y, conds)
