"""Change classification: label stored and feed rows inserted, updated, deleted or unchanged.

``classify`` does the whole job with a single full outer join on the key columns. Each side
carries a presence marker because a row's key alone cannot show which side it came from.
One projection then applies the decision table:

=========  =======  ======  ===  ============  ============
in stored  in feed  same    tag  values from   rec_eff_dt
=========  =======  ======  ===  ============  ============
no         yes              I    feed          run date
yes        no               D    stored        run date
yes        yes      false   U    feed          run date
yes        yes      true    N    stored        stored date
=========  =======  ======  ===  ============  ============

Rows with a NULL in any key never match; a hash of the row spreads them over the join's tasks. A
key that holds a large share of the rows (found from a seeded sample of the key columns) is split
over salt buckets: the side with more rows of it is spread, and the other side is copied into
each bucket, so no single task sees the whole key. Copies that find no partner in their bucket
are dropped, as they have partners in others. Duplicate keys pair every stored row with every
feed row; keys should be unique for a meaningful dimension.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.functions.equality import all_equal
from snaptrail.functions.hashing import hash_of
from snaptrail.functions.naming import col
from snaptrail.spec import (
    COMPARE_MD5,
    DELETED,
    INSERTED,
    REC_EFF_DT,
    ROW_OPERN,
    UNCHANGED,
    UPDATED,
    ChangeSpec,
    check_run_date,
)

TAG = ROW_OPERN


@dataclass(frozen=True)
class SkewPolicy:
    """How hot keys are found and split.

    A key is hot when it has at least ``min_sampled_rows`` rows in a seeded ``sample_fraction``
    sample of both sides, and more than half a shuffle partition's share of that sample. So there
    are never more hot keys than twice the shuffle partitions, which bounds the table of them that
    is broadcast. Their rows are dealt over ``salt_buckets`` buckets.
    """

    sample_fraction: float = 1e-4
    min_sampled_rows: int = 20
    salt_buckets: int = 64
    seed: int = 17


DEFAULT_SKEW = SkewPolicy()


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [c.isNull() for c in cols])


class _Sides:
    """The two inputs renamed to positional names (``_s0``, ``_f0``, ...) so any column
    name, even one with dots or clashing with a helper, survives the join."""

    def __init__(self, stored: DataFrame, feed: DataFrame, spec: ChangeSpec, copies: str | None = None):
        self.business = spec.business_columns(stored.columns)
        missing = [c for c in self.business if c not in feed.columns]
        if missing:
            raise ValueError(f"feed lacks columns {missing}")
        for k in spec.keys:
            if k not in self.business:
                raise ValueError(f"key column {k!r} is not a business column")
        if REC_EFF_DT not in stored.columns:
            raise ValueError("stored rows need a rec_eff_dt column")
        self.spec = spec
        self.types = {f.name: f.dataType for f in stored.schema.fields}
        self.idx = {c: i for i, c in enumerate(self.business)}
        self.key_idx = [self.idx[k] for k in spec.keys]
        self.tracked = [c for c in spec.tracked_columns(self.business) if c != copies]
        self.stored = stored.select(
            *[col(c).alias(f"_s{i}") for i, c in enumerate(self.business)],
            col(REC_EFF_DT).alias("_sdt"),
            F.lit(True).alias("_sp"),
        )
        self.feed = feed.select(
            *[col(c).alias(f"_f{i}") for i, c in enumerate(self.business)],
            F.lit(True).alias("_fp"),
        )

    def s(self, name: str) -> Column:
        return F.col(f"_s{self.idx[name]}")

    def f(self, name: str) -> Column:
        return F.col(f"_f{self.idx[name]}")

    def s_keys(self):
        return [F.col(f"_s{i}") for i in self.key_idx]

    def f_keys(self):
        return [F.col(f"_f{i}") for i in self.key_idx]

    def same(self) -> Column:
        """Pair equality on the tracked columns, by values or by the legacy hash."""
        if self.spec.compare == COMPARE_MD5:
            return self._hash(self.s) == self._hash(self.f)
        return all_equal((self.s(c), self.f(c), self.types[c]) for c in self.tracked)

    def _hash(self, side) -> Column:
        return hash_of((c, side(c), self.types[c]) for c in self.tracked)


def _pair_keys_equal(sides: _Sides) -> Column:
    return reduce(lambda a, b: a & b, [s == f for s, f in zip(sides.s_keys(), sides.f_keys())])


def _paired_rows(sides: _Sides, skew: SkewPolicy | None) -> DataFrame:
    """All stored and feed rows, side by side where their keys match."""
    s_names, f_names = ([f"_{side}{i}" for i in sides.key_idx] for side in "sf")
    buckets = (skew or DEFAULT_SKEW).salt_buckets
    hot = _hot_keys(sides, s_names, f_names, skew) if skew else []
    s = _salted(sides.stored, s_names, "_s", hot, buckets, copied=lambda row: row["feed"] > row["stored"] > 0)
    f = _salted(sides.feed, f_names, "_f", hot, buckets, copied=lambda row: row["stored"] >= row["feed"] > 0)
    pairs = s.join(f, _pair_keys_equal(sides) & (F.col("_ssalt") == F.col("_fsalt")), "full_outer")
    if hot:
        lone_copy = (F.col("_scopy") & F.col("_fp").isNull()) | (F.col("_fcopy") & F.col("_sp").isNull())
        pairs = pairs.where(~F.coalesce(lone_copy, F.lit(False)))
    return pairs


def _salted(rows: DataFrame, names: list[str], side: str, hot: list[dict], buckets: int, copied) -> DataFrame:
    """``rows`` with a salt: 0, or a hash of the row where a key is NULL or hot; copied keys get a row for each bucket."""
    hashed = [F.col(f.name) for f in rows.schema.fields if "map<" not in f.dataType.simpleString()]
    own = F.pmod(F.xxhash64(*hashed), F.lit(buckets)).cast("int")
    no_key = _any_null([F.col(n) for n in names])
    if not hot:
        return rows.withColumn(f"{side}salt", F.when(no_key, own).otherwise(0))
    schema = T.StructType([T.StructField(n, rows.schema[n].dataType) for n in names] + [T.StructField(f"{side}copy", T.BooleanType())])
    table = rows.sparkSession.createDataFrame([(*row["keys"], bool(copied(row))) for row in hot], schema)
    marked = rows.join(F.broadcast(table), names, "left")
    every = F.sequence(F.lit(0), F.lit(buckets - 1))
    spread = no_key | F.col(f"{side}copy").isNotNull()
    salts = F.when(F.col(f"{side}copy"), every).otherwise(F.array(F.when(spread, own).otherwise(0)))
    return marked.withColumn(f"{side}salt", F.explode(salts))


def _hot_keys(sides: _Sides, s_names: list[str], f_names: list[str], policy: SkewPolicy) -> list[dict]:
    """Hot keys with the exact number of their rows on each side. Only key columns are read."""
    names = [f"_k{i}" for i in range(len(s_names))]
    keys = [
        rows.select(*own).toDF(*names).where(~_any_null([F.col(n) for n in names])).withColumn("_stored", F.lit(stored))
        for rows, own, stored in ((sides.stored, s_names, 1), (sides.feed, f_names, 0))
    ]
    sample = keys[0].sample(fraction=policy.sample_fraction, seed=policy.seed).union(keys[1].sample(fraction=policy.sample_fraction, seed=policy.seed + 1))
    columns = [F.col(n) for n in names]
    spark = sample.sparkSession
    most = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = sample.groupingSets([columns, []], *columns).agg(F.count("*").alias("_n"), F.grouping_id().alias("_all"))
    # The sum over all keys comes first; at most ``most`` keys can be above the share asked for.
    top = counted.where(F.col("_n") >= policy.min_sampled_rows).orderBy(F.desc("_all"), F.desc("_n"), *names).limit(most + 1).collect()
    found = [tuple(row[n] for n in names) for row in top[1:] if row["_n"] * most > top[0]["_n"]]
    if not found:
        return []
    hot = F.broadcast(spark.createDataFrame(found, sample.select(*names).schema))
    exact = keys[0].union(keys[1]).join(hot, names).groupBy(*names).agg(F.sum("_stored").alias("stored"), F.count("*").alias("_n"))
    return [{"keys": tuple(row[n] for n in names), "stored": row["stored"], "feed": row["_n"] - row["stored"]} for row in exact.collect()]


def classify(
    stored: DataFrame,
    feed: DataFrame,
    spec: ChangeSpec,
    run_date: str,
    skew: SkewPolicy | None = DEFAULT_SKEW,
    copies: str | None = None,
) -> DataFrame:
    """Every stored and feed row labelled ``I``, ``U``, ``D`` or ``N``.

    ``stored`` is the current snapshot (business columns plus ``rec_eff_dt``; ``row_opern``
    is ignored), ``feed`` a complete extract with the same business columns. The result has
    the stored business columns in their order, then ``row_opern`` and ``rec_eff_dt``.
    Pass ``skew=None`` to skip hot-key detection when keys are known to be spread evenly.
    ``copies`` names a column of both sides that says how many equal rows a row stands for; a
    pair then stands for as many pairs as the product of both numbers.
    """
    check_run_date(run_date)
    sides = _Sides(stored, feed, spec, copies)
    paired = _paired_rows(sides, skew)
    tag = (
        F.when(F.col("_sp").isNull(), F.lit(INSERTED))
        .when(F.col("_fp").isNull(), F.lit(DELETED))
        .when(sides.same(), F.lit(UNCHANGED))
        .otherwise(F.lit(UPDATED))
    )
    tagged = paired.withColumn("_tag", tag)
    takes_feed = F.col("_tag").isin(INSERTED, UPDATED)
    one = F.lit(1).cast("long")
    return tagged.select(
        *[
            (F.coalesce(F.col(f"_s{i}"), one) * F.coalesce(F.col(f"_f{i}"), one)).alias(c)
            if c == copies
            else F.when(takes_feed, F.col(f"_f{i}")).otherwise(F.col(f"_s{i}")).alias(c)
            for i, c in enumerate(sides.business)
        ],
        F.col("_tag").alias(ROW_OPERN),
        F.when(F.col("_tag") == UNCHANGED, F.col("_sdt")).otherwise(F.lit(run_date)).alias(REC_EFF_DT),
    )


def change_set(classified: DataFrame) -> DataFrame:
    """The rows that go to history: inserted, updated and deleted."""
    return classified.where(F.col(ROW_OPERN) != UNCHANGED)


def next_snapshot(classified: DataFrame) -> DataFrame:
    """The rows of the next snapshot: inserted, updated and unchanged; deleted rows leave."""
    return classified.where(F.col(ROW_OPERN) != DELETED)


def filter_live_changes(changes: DataFrame) -> DataFrame:
    """A change set without its deletions: the rows that enter the snapshot as new versions."""
    return changes.where(F.col(ROW_OPERN) != DELETED)
