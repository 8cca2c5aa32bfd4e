"""Text canonicalisation used to tell cosmetic edits (case, spaces, Unicode form) from real ones."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EDGE_SPACE = r"^\s+|\s+$"


# The helpers below keep their whole logic inside the function body, so Spark ships them to
# Python workers by value and the workers need nothing but pandas installed.


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC normal form; Spark has no built-in for it, so this is a vectorised helper."""
    import unicodedata

    return values.map(lambda v: v if v is None else unicodedata.normalize("NFC", v))


@F.pandas_udf(T.ArrayType(T.StringType()))
def nfc_elements(values: pd.Series) -> pd.Series:
    """NFC of every element of a string array; a NULL array stays NULL."""
    import unicodedata

    def one(arr):
        if arr is None:
            return None
        return [v if v is None else unicodedata.normalize("NFC", v) for v in arr]

    return values.map(one)


def _tidy(column: Column) -> Column:
    # Regex white space covers tabs and newlines as well as spaces.
    return F.lower(F.regexp_replace(column, _EDGE_SPACE, ""))


def canonical(column: Column, dtype: T.DataType) -> Column:
    """NFC, then leading and trailing white space removed, then lower case; NULL stays NULL.

    Strings are canonicalised directly and string arrays element by element; other types
    are returned unchanged.
    """
    if isinstance(dtype, T.StringType):
        return _tidy(nfc(column))
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StringType):
        return F.transform(nfc_elements(column), _tidy)
    return column
