"""The legacy change hash: MD5 of the tracked values joined by a pipe, in column-name order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.functions.naming import q
from snaptrail.spec import ChangeSpec

HASH_COLUMN = "hash"
#: Hash given to every row when nothing is tracked: MD5 of the text '1'.
KEY_ONLY_HASH_INPUT = "1"


def _as_text(column: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.ArrayType):
        if isinstance(dtype.elementType, T.StringType):
            return column
        return F.transform(column, lambda x: x.cast("string"))
    return column.cast("string")


def hash_of(named_columns) -> Column:
    """MD5 of ``(name, column, dtype)`` values joined by a pipe, taken in sorted name order."""
    ordered = sorted(named_columns, key=lambda t: t[0])
    if not ordered:
        return F.md5(F.lit(KEY_ONLY_HASH_INPUT))
    return F.md5(F.concat_ws("|", *[_as_text(c, t) for _, c, t in ordered]))


def row_hash_expr(schema: T.StructType, spec: ChangeSpec) -> Column:
    """Lower-case hex MD5 of the non-NULL tracked values joined by ``'|'``.

    Columns are taken in case-sensitive name order. NULL values are skipped, not marked,
    and pipes inside values are not escaped, so different rows can share a hash: this is
    the legacy comparison, kept on purpose for ``compare='md5'``. Array columns add their
    non-NULL elements in order. With no tracked column every row hashes the text ``'1'``.
    """
    types = {f.name: f.dataType for f in schema.fields}
    tracked = spec.tracked_columns([f.name for f in schema.fields])
    return hash_of((c, F.col(q(c)), types[c]) for c in tracked)


def add_row_hash(df: DataFrame, spec: ChangeSpec, name: str = HASH_COLUMN) -> DataFrame:
    """``df`` with one more column holding :func:`row_hash_expr`."""
    if name in df.columns:
        raise ValueError(f"column {name!r} already exists; pass another name for the hash")
    return df.withColumn(name, row_hash_expr(df.schema, spec))
