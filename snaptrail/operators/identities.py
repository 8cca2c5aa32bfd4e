"""Follows entities whose key was changed: by equal records over time, or by nearly equal values."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.functions.naming import col
from snaptrail.sinks.tables import checkpoint_root

#: Min-hashes of a text, in bands of so many. Of texts that share seven tenths of their groups of three
#: characters, which three edits in fifty characters leave, all but one in 10,000 share a band.
BANDS, BAND_SIZE, GROUP = 24, 3, 3


def recorded_states(rows: DataFrame, columns) -> DataFrame:
    """``(key, moment, record)``: a digest of the set of distinct rows that a key has at a moment.

    Each row's values are hashed with their names and NULLs; sums of the hashes stand for the set, so no
    key's rows have to be gathered.
    """
    digest = F.sha2(F.to_json(F.struct(*map(col, columns)), {"ignoreNullFields": "false"}), 256)
    part = lambda at: F.sum(F.conv(F.substring("row", at, 15), 16, 10).cast("decimal(38,0)")).alias(f"s{at}")
    sets = rows.select("key", "moment", digest.alias("row")).distinct().groupBy("key", "moment").agg(F.count("*").alias("n"), *map(part, (1, 16, 31)))
    return sets.select("key", "moment", F.struct("n", "s1", "s16", "s31").alias("record"))


def continuations(states: DataFrame, moments: int) -> DataFrame:
    """``(key, earlier_key)``: keys that take over the record of a key which ends when they begin.

    ``states(key, moment, record)`` has one row for each key and moment at which it exists; moments are
    numbered from 0 to ``moments - 1``. A key begins at its first moment and ends at one that lacks it after
    one that has it. Two keys are linked if no other key that begins or ends at that moment has the same record.
    """
    own = Window.partitionBy("key").orderBy("moment")
    placed = states.select("*", F.lag("moment").over(own).alias("before"), F.lead("moment").over(own).alias("after"))
    begins = placed.where("before is null").select("moment", "record", F.col("key").alias("begun"), F.lit(None).alias("ended"))
    over = (F.col("moment") + 1 < moments) & ~F.col("after").eqNullSafe(F.col("moment") + 1)
    ends = placed.where(over).select(F.col("moment") + 1, "record", F.lit(None), "key")
    events = begins.union(ends).groupBy("moment", "record").agg(F.count("*").alias("n"), F.max("begun").alias("key"), F.max("ended").alias("earlier_key"))
    return events.where("n = 2 and key is not null and earlier_key is not null").select("key", "earlier_key")


def first_keys(keys: DataFrame, links: DataFrame) -> DataFrame:
    """``(key, first_key, n_changes)`` for every key, following ``links(key, earlier_key)`` back to the start.

    Every round replaces each link by the link of the key it leads to, so the longest chain takes as many
    rounds as its length has binary digits. A key has at most one earlier one, and links form no circle.
    """
    context = links.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(links.sparkSession))
    chains = links.select("key", F.col("earlier_key").alias("first_key"), F.lit(1).cast("long").alias("n_changes")).persist(StorageLevel.MEMORY_AND_DISK)
    while True:
        onward = chains.select(F.col("key").alias("first_key"), F.col("first_key").alias("further"), F.col("n_changes").alias("more"))
        joined = chains.join(onward, "first_key", "left")
        if joined.where("further is not null").isEmpty():
            break
        longer = joined.select("key", F.coalesce("further", "first_key").alias("first_key"), (F.col("n_changes") + F.coalesce("more", F.lit(0))).alias("n_changes"))
        # A checkpoint cuts the lineage, which would double with every round.
        chains = longer.checkpoint()
    return keys.select("key").distinct().join(chains, "key", "left").select("key", F.coalesce("first_key", "key").alias("first_key"), F.coalesce("n_changes", F.lit(0).cast("long")).alias("n_changes"))


def _groups(text: Column) -> Column:
    """Hashes of all groups of neighbouring characters."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - GROUP + 1, F.lit(1))), lambda at: F.xxhash64(F.substr(text, at, F.lit(GROUP))))


def _bands(groups: str) -> Column:
    """What two similar texts probably have in common: for each band, a hash of its min-hashes."""
    least = lambda number: F.array_min(F.transform(groups, lambda g: F.xxhash64(F.lit(number), g)))
    return F.array(*(F.xxhash64(F.lit(band), *(least(band * BAND_SIZE + n) for n in range(BAND_SIZE))) for band in range(BANDS)))


def near_texts(left: DataFrame, right: DataFrame, most: int = 3) -> DataFrame:
    """``(left, right, distance)``: pairs of distinct texts that at most ``most`` edits of characters turn into each other.

    Both tables have a column ``text``; null texts match nothing. Texts meet only if they share a band of
    min-hashes, so very few pairs of short or much edited texts can be missed; none is reported wrongly.
    """
    sides = []
    for rows, name in ((left, "left"), (right, "right")):
        texts = rows.select("text").where("text is not null").distinct().withColumn("groups", _groups(F.col("text")))
        sides.append(texts.select(F.col("text").alias(name), F.explode(_bands("groups")).alias("band")))
    pairs = sides[0].join(sides[1], "band").where(F.abs(F.length("left") - F.length("right")) <= most).select("left", "right").distinct()
    return pairs.withColumn("distance", F.levenshtein("left", "right", most)).where("distance >= 0")


def near_rekeys(gone: DataFrame, new: DataFrame, most: int = 3) -> DataFrame:
    """``(old_key, new_key, distance)``: keys that left and keys that came with nearly the same text.

    ``gone`` and ``new`` have columns ``key`` and ``text``; a key may have several texts, of which the nearest counts.
    """
    found = near_texts(gone, new, most)
    old = gone.select(F.col("key").alias("old_key"), F.col("text").alias("left")).distinct()
    now = new.select(F.col("key").alias("new_key"), F.col("text").alias("right")).distinct()
    return found.join(old, "left").join(now, "right").groupBy("old_key", "new_key").agg(F.min("distance").alias("distance"))
