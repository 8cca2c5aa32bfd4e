"""Connected components of a link table, as a distributed computation.

Each round points every node's larger neighbours, then its smaller ones, at the smallest node
in reach. The links turn into stars whose centres are the smallest nodes of their components.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.llm.storage import stored


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Joins the groups that links connect, in memory; a group's label is its smallest member."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _round(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("least"))
    outward = both.join(least, "node").where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()
    lowest = outward.groupBy("high").agg(F.min("low").alias("least"))
    inward = outward.join(lowest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return inward.union(lowest.select("high", F.col("least").alias("low"))).where("high > low").distinct()


def component_stars(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(high, low)`` but the smallest of each component.

    Needs ``high > low``. The component is named by its smallest node.
    """
    links, before = stored(links.distinct()), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        links, before = stored(_round(links)), mark
