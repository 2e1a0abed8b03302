"""SimHash near-duplicates: groups of documents whose fingerprints differ in few bits.

Equal fingerprints are reduced to one class first, so a text copied to a
third of all rows is one point of the search. The search is a general
pigeonhole filter: the bits are cut into parts of correlated bits, each part
gets its own distance threshold, and two fingerprints within the total
distance must be within the threshold of at least one part. The thresholds
come from a dynamic program over estimated costs. Every candidate is verified
on all bits inside its bucket; a large bucket yields a spanning forest of its
links, never all its pairs.

Empty and null texts have fingerprint zero and take part like any other.
Rows without an id join groups but cannot name them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from chatmood.llm.components import connected_components
from chatmood.session import checkpoint_root

BITS = 64
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
# Distinct fingerprints sampled to estimate how often a part's bits agree.
PLAN_SAMPLE = 2048
# Cost of shuffling one bucket row, in verified pairs.
ROW_COST = 60.0
# Buckets up to this size are verified by shifted comparison, larger ones by search.
SMALL_BUCKET = 32


def fingerprint_text(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[shingle - 1:].tolist() if len(words) >= shingle else [len(joined)]
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_digest
    for at in range(0, len(ends), HASHES_AT_ONCE):
        part = ends[at:at + HASHES_AT_ONCE]
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:], part)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends)).view(">i8")[0])


def simhash(text: Column, shingle: int) -> Column:
    """Column of SimHash fingerprints over shingles of ``shingle`` words."""
    @F.pandas_udf(LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle) for t in texts], dtype="int64")
    return fingerprints(text)


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bit positions into parts of near-equal size, correlated bits together."""
    spread = bits - bits.mean(0)
    norm = np.sqrt((spread ** 2).sum(0)) + 1e-9
    likeness = np.abs(spread.T @ spread) / np.outer(norm, norm)
    free, out = list(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [max(free, key=lambda b: likeness[b, free].sum())]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: likeness[b, group].sum()))
            free.remove(group[-1])
        out.append(sorted(group))
    return out


def part_cost(bits: np.ndarray, n: int, part: list[int], threshold: int) -> float:
    """Estimated cost of probing one part: its bucket rows plus the pairs that meet there."""
    if threshold < 0:
        return 0.0
    own = bits[:, part]
    distance = own @ (1 - own).T
    distance = distance + distance.T
    seen = (np.count_nonzero(distance <= threshold) - len(bits)) / max(1, len(bits) * (len(bits) - 1))
    fair = sum(comb(len(part), d) for d in range(threshold + 1)) / 2 ** len(part)
    return n * comb(len(part), threshold) * ROW_COST + max(seen, fair) * n * n / 2


def bucket_masks(sample: list[int], n: int, distance: int) -> list[int]:
    """Masks under which any two fingerprints within ``distance`` bits agree at least once.

    For every number of parts, a dynamic program spreads ``distance + 1``
    over (threshold + 1) of the parts at the least estimated cost; the
    cheapest plan wins. A part with threshold t gives one mask for each
    choice of t ignored bits.
    """
    values = np.array(sample or [0], np.int64).astype(">i8")
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
    plans = []
    for count in range(2, distance + 2):
        parts = correlated_parts(bits, count)
        best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            costs = [part_cost(bits, n, part, t) for t in range(-1, min(distance, 2) + 1)]
            after: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in best.items():
                for units, more in enumerate(costs):
                    total = spent + units
                    if total <= distance + 1 and cost + more < after.get(total, (np.inf,))[0]:
                        after[total] = (cost + more, [*chosen, units - 1])
            best = after
        if distance + 1 in best:
            plans.append((*best[distance + 1], parts))
    _, thresholds, parts = min(plans, key=lambda p: p[0])
    masks = []
    for part, threshold in zip(parts, thresholds):
        if threshold >= 0:
            for ignored in combinations(part, threshold):
                mask = sum(1 << (BITS - 1 - b) for b in part if b not in ignored)
                masks.append(mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask)
    return masks


def forest(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect a bucket: breadth-first search that compares each frontier with what is left."""
    left, heads, tails = np.arange(len(prints)), [], []
    while len(left):
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            reached = []
            for at in range(0, len(frontier), 64):
                if not len(left):
                    break
                near = np.bitwise_count(prints[frontier[at:at + 64], None] ^ prints[None, left]) <= distance
                hit = near.any(0)
                heads.append(frontier[at:at + 64][near[:, hit].argmax(0)])
                tails.append(left[hit])
                reached.append(left[hit])
                left = left[~hit]
            frontier = np.concatenate(reached) if reached else left[:0]
    none = np.zeros(0, np.int64)
    return (np.concatenate(heads), np.concatenate(tails)) if heads else (none, none)


def bucket_links(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links inside each bucket of rows sorted by bucket."""
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(group)])))
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    heads, tails = [], []
    for shift in range(1, min(SMALL_BUCKET, int(sizes.max()))):
        same = np.flatnonzero((group[shift:] == group[:-shift]) & small[shift:])
        near = same[np.bitwise_count(prints[same] ^ prints[same + shift]) <= distance]
        heads.append(near)
        tails.append(near + shift)
    for k in np.flatnonzero(sizes > SMALL_BUCKET):
        a, b = forest(prints[starts[k]:starts[k] + sizes[k]], distance)
        heads.append(a + starts[k])
        tails.append(b + starts[k])
    none = np.zeros(0, np.int64)
    return (np.concatenate(heads), np.concatenate(tails)) if heads else (none, none)


def near_links(classes: DataFrame, distance: int) -> DataFrame:
    """Links (src, dst) that connect classes (node, fingerprint) within ``distance`` bits.

    The sample that plans the buckets is bounded; the plan changes only the
    cost of the search, never its result.
    """
    sampled = [r[0] for r in classes.orderBy(F.xxhash64("fingerprint")).limit(PLAN_SAMPLE)
               .select("fingerprint").collect()]
    masks = bucket_masks(sampled, classes.count(), distance)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 4

        def links(columns: list[np.ndarray]) -> pa.RecordBatch:
            mask, key, prints, node = columns
            group = np.cumsum(np.concatenate(([0], (mask[1:] != mask[:-1]) | (key[1:] != key[:-1]))))
            a, b = bucket_links(group, prints.view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["src", "dst"])

        for batch in batches:
            rows = [np.concatenate((old, column.to_numpy())) for old, column in zip(kept, batch.columns)]
            if not len(rows[0]):
                continue
            # The last bucket may go on in the next batch.
            end = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            cut = int(end[-1]) + 1 if len(end) else 0
            kept = [c[cut:] for c in rows]
            if cut:
                yield links([c[:cut] for c in rows])
        if len(kept[0]):
            yield links(kept)

    buckets = (classes.select("fingerprint", "node", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
               .select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint", "node"))
    return (buckets.repartition("mask", "key").sortWithinPartitions("mask", "key")
            .mapInArrow(verify, "src long, dst long").distinct())


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                   distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Two documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest id reachable over
    links. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                         simhash(F.col(text), shingle).alias("fingerprint")).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    named = classes.where("node IS NOT NULL")
    components = connected_components(near_links(named, distance))
    labels = (classes.join(components, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                         distance: int = 4) -> DataFrame:
    """Keep of every SimHash group the document with the smallest id, with all its columns."""
    groups = simhash_groups(docs, doc_id, text, shingle, distance)
    extra = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__extra_id"))
    return docs.join(extra, docs[doc_id] == F.col("__extra_id"), "left_anti")
