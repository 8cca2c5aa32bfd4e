"""Setting the operation code and effective date on rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.functions.naming import col
from snaptrail.spec import REC_EFF_DT, ROW_OPERN, UNCHANGED


def stamp_change_metadata(df: DataFrame, tag: str, run_date: str | None = None) -> DataFrame:
    """Set ``row_opern`` to ``tag`` and, except for unchanged rows, ``rec_eff_dt`` to the run date.

    Unchanged (``N``) rows keep their stored ``rec_eff_dt``; the stamped columns are placed
    last, after the business columns, whether or not ``df`` had them before.
    """
    business = [c for c in df.columns if c not in (ROW_OPERN, REC_EFF_DT)]
    if tag == UNCHANGED:
        if REC_EFF_DT not in df.columns:
            raise ValueError("unchanged rows keep their stored rec_eff_dt, which is missing")
        date = col(REC_EFF_DT)
    else:
        if run_date is None:
            raise ValueError(f"rows tagged {tag!r} need a run date")
        date = F.lit(run_date)
    return df.select(*[col(c) for c in business], F.lit(tag).alias(ROW_OPERN), date.alias(REC_EFF_DT))
