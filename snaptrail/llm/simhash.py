"""Near-duplicate documents by SimHash fingerprints, linked by a self-join of binary tries.

Every text becomes a 64-bit fingerprint. Two texts are linked if their fingerprints differ in
few bits. Of so many blocks of bits plus one, at least one block is equal in both, so tries are
built under every value of every block. In a trie, pairs of nodes are walked down together: the
bits in which their paths differ add up, and a pair beyond the error budget is dropped with all
that lies below it. Pairs whose leaves are already in one group are dropped too, so that
thousands of copies that differ in a bit or two don't become millions of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.llm.components import component_stars, merge_labels
from snaptrail.llm.storage import stored
from snaptrail.llm.words import NONSPACE, WordSlice, single_spaced, word_slices

BITS = 64
HASH_SEED = 42
#: Node pairs walked at once, and trie rows dealt to one task on average.
PAIRS_AT_ONCE, ROWS_PER_BUCKET = 1 << 20, 200_000


def _shingle_hashes(words: WordSlice, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``length`` words, joined by single spaces, and the number of runs of each text."""
    text, starts, ends = single_spaced(words)
    runs = np.where(words.counts >= length, words.counts - length + 1, np.minimum(words.counts, 1))
    firsts = np.repeat(words.bounds[:-1] - np.concatenate(([0], np.cumsum(runs)[:-1])), runs) + np.arange(runs.sum())
    lasts = firsts + np.repeat(np.minimum(words.counts, length), runs) - 1
    digest = xxhash.xxh64_intdigest
    found = (digest(text[a:b], HASH_SEED) for a, b in zip(starts[firsts].tolist(), ends[lasts].tolist()))
    return np.fromiter(found, np.uint64, len(firsts)), runs


def _majority(hashes: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """For each text the bits that are set in over half of its hashes."""
    out = np.zeros(len(runs), np.uint64)
    some = np.flatnonzero(runs)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        firsts = (np.cumsum(runs) - runs)[some]
        sums = np.add.reduceat(bits, firsts, axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * sums > runs[some, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """The rows of ``docs`` with a ``fingerprint`` in place of ``text``; its bits as a signed long."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_majority(*_shingle_hashes(words, shingle)) for words in word_slices(batch.column(place), NONSPACE)]
            values = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield batch.set_column(place, "fingerprint", pa.array(values.view(np.int64)))

    fields = [T.StructField("fingerprint", T.LongType()) if n == place else f for n, f in enumerate(docs.schema.fields)]
    return docs.mapInArrow(run, T.StructType(fields))


def _uniform_pairs(labels: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Which node pairs have all their leaves in one group already."""
    changes = np.concatenate(([0], np.cumsum(labels[1:] != labels[:-1])))
    a, a_end, b, b_end = pairs[0], pairs[1] - 1, pairs[2], pairs[3] - 1
    return (changes[a] == changes[a_end]) & (changes[b] == changes[b_end]) & (labels[a] == labels[b])


def _one_bit_links(values: np.ndarray, roots: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal root that differ in one bit; ``values`` ascends within each root."""
    order = np.arange(len(values))
    left, right = [order[:0]], [order[:0]]
    keyed = (roots.astype(np.uint64) << np.uint64(bits)) | (values & np.uint64((1 << bits) - 1))
    for bit in range(bits):
        clear = order[(keyed >> np.uint64(bit)) & np.uint64(1) == 0]
        wanted = keyed[clear] | np.uint64(1 << bit)
        at = np.minimum(np.searchsorted(keyed, wanted), len(keyed) - 1)
        hit = keyed[at] == wanted
        left.append(clear[hit])
        right.append(at[hit])
    return np.concatenate(left), np.concatenate(right)


def trie_groups(values: np.ndarray, roots: np.ndarray, shared: int, most: int) -> np.ndarray:
    """Groups the rows that differ in at most ``most`` bits, directly or through others of the same root.

    ``values`` are distinct within a root and have their top ``shared`` bits in common there; rows
    are ordered by root and value. Returns each row's group as the index of a member.
    """
    rows = len(values)
    labels = np.arange(rows)
    if rows < 2:
        return labels
    edges = np.concatenate(([0], np.flatnonzero(roots[1:] != roots[:-1]) + 1, [rows]))
    sizes = np.diff(edges)
    crowded = sizes > 64
    if 0 < crowded.sum() < 1 << shared:
        crowd = np.flatnonzero(np.repeat(crowded, sizes))
        a, b = _one_bit_links(values[crowd], np.repeat(np.arange(crowded.sum()), sizes[crowded]), BITS - shared)
        labels = merge_labels(labels, crowd[a], crowd[b])
    zeros: dict[int, np.ndarray] = {}
    tops = np.stack((edges[:-1], edges[1:], edges[:-1], edges[1:], np.zeros(len(sizes), np.int64)))
    stack = [(shared, tops[:, sizes > 1])]
    while stack:
        depth, pairs = stack.pop()
        pairs = pairs[:, ~_uniform_pairs(labels, pairs)]
        alone = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, alone], pairs[2, alone]
        near = np.bitwise_count(values[a] ^ values[b]) <= most
        labels = merge_labels(labels, a[near], b[near])
        pairs = pairs[:, ~alone]
        if depth == BITS or not pairs.shape[1]:
            continue
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, half:]), (depth, pairs[:, :half])]
            continue
        if depth not in zeros:
            zeros[depth] = np.concatenate(([0], np.cumsum((values >> np.uint64(BITS - 1 - depth)) & np.uint64(1) == 0)))
        count = zeros[depth]
        a, a_end, b, b_end, differ = pairs
        a_mid, b_mid, same = a + count[a_end] - count[a], b + count[b_end] - count[b], a == b
        below = [np.stack((a, a_mid, b, b_mid, differ)), np.stack((a_mid, a_end, b_mid, b_end, differ)), np.stack((a, a_mid, b_mid, b_end, differ + 1)), np.stack((a_mid, a_end, b, b_mid, differ + 1))[:, ~same]]
        joined = np.concatenate(below, axis=1)
        joined = joined[:, (joined[0] < joined[1]) & (joined[2] < joined[3]) & (joined[4] <= most)]
        stack.append((depth + 1, joined[:, (joined[0] != joined[2]) | (joined[1] - joined[0] > 1)]))
    return labels


def _bucket_links(bits: int, most: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        block = rows["block"].to_numpy().astype(np.uint64)
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        turn = block * np.uint64(bits)
        values = np.where(turn > 0, (values << turn) | (values >> (np.uint64(BITS) - np.maximum(turn, np.uint64(1)))), values)
        roots = (block << np.uint64(bits)) | (values >> np.uint64(BITS - bits))
        order = np.lexsort((values, roots))
        nodes = rows["node"].to_numpy()[order]
        labels = trie_groups(values[order], roots[order], bits, most)
        least = nodes.copy()
        np.minimum.at(least, labels, nodes)
        least = least[labels]
        return pd.DataFrame({"high": nodes, "low": least})[nodes > least]

    return run


def linked_nodes(nodes: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, component_id)``: the smallest ``node`` within reach of each row of ``nodes(fingerprint, node)``.

    Fingerprints and nodes are distinct, and the table is a stored one.
    """
    if not 1 <= max_bits < 16:
        raise ValueError("max_bits must be from 1 to 15")
    bits = BITS // (max_bits + 1)
    blocks = F.explode(F.sequence(F.lit(0), F.lit(max_bits))).alias("block")
    turned = nodes.select("*", blocks)
    value = F.expr(f"shiftrightunsigned(fingerprint, {BITS - bits} - block * {bits}) & {(1 << bits) - 1}L")
    buckets = max(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), nodes.count() * (max_bits + 1) // ROWS_PER_BUCKET)
    dealt = turned.withColumn("bucket", F.pmod(F.xxhash64("block", value), F.lit(buckets)))
    links = dealt.groupBy("bucket").applyInPandas(_bucket_links(bits, max_bits), "high long, low long")
    stars = component_stars(links)
    return stored(nodes.join(stars, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Texts are lower-cased (A-Z) and cut into words at white space. The fingerprint is made of
    hashed runs of ``shingle`` words, repeats included; a text of fewer words is one run, and a
    text without words, null or empty, has the fingerprint zero and is linked like any other.
    Documents link at ``max_bits`` or fewer differing bits; ``component_id`` is the smallest
    doc_id that links reach. Rows with a null doc_id can't be named and are left out; rows that
    repeat a doc_id are returned as often. Other columns are ignored. An empty table gives an
    empty result. Memory grows with the longest single text.
    """
    marked = stored(fingerprints(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string")), shingle))
    named = linked_nodes(stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))), max_bits)
    return marked.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs``, with all its columns, of each group that :func:`near_duplicates` would form.

    The row with the smallest doc_id stays, null being the largest; of rows that repeat it, any one. Texts
    are copied once, under a key of their own; groups and the rows that stay are found without them.
    """
    keyed = stored(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("key")))
    prints = fingerprints(keyed.select("key", "row.doc_id", "row.text"), shingle)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = stored(prints.groupBy("fingerprint").agg(F.min(place).alias("first")))
    named = linked_nodes(first.select("fingerprint", F.col("fingerprint").alias("node")), max_bits)
    stays = first.join(named, "fingerprint").groupBy("component_id").agg(F.min("first").alias("first"))
    return keyed.join(stays.select("first.key"), "key", "left_semi").select("row.*")


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-identical documents, by three-word runs and at most three differing bits."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=3, max_bits=3)
