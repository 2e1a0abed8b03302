"""MinHash near-duplicates: groups of documents whose word shingles overlap strongly.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``SIMILAR``. The search is an LSH forest:

1. Documents with equal sets become one class, so a text copied to a third of
   all rows is one point of the search.
2. A class has a MinHash signature. Each stretch of it is the label of one
   tree; sorted by label, the classes that share the longest prefixes with a
   class are its neighbours. A region of the order is a run of classes that share
   a prefix. It is ``DEPTH`` values deep, and deeper where it would be crowded.
3. Neighbours of a region are joined where their signatures look similar.
   This gives rough groups, which hold every link that the trees can see.
4. The texts of each rough group meet in one task, once, and every link is decided
   on the full sets. The texts of a large group are dealt to tiles, one for each
   pair of its parts, so that no task holds more than two parts.

A tree sees a link of the least similarity with probability
``SIMILAR ** DEPTH``, so all of them miss one in about 100,000, and one in
2,000 in crowded regions.

A text of fewer words than a shingle is one shingle; one without words is
linked with nothing. Rows that share an id count as one document. Rows without
an id join groups of equal texts but name and link none. An empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmood.llm.components import connected_components
from chatmood.llm.passages import ODD, gram_hashes, mixed
from chatmood.session import checkpoint_root

SHINGLE = 3
# In hundredths, so that the comparison is exact.
SIMILAR = 85
# Share of equal signature values from which a pair counts as possibly linked: over four deviations below SIMILAR.
LIKELY = 0.7
TREES, LABEL = 16, 8
DEPTH, CROWDED_DEPTH = 4, 6
# Classes that share a prefix before their region is cut at a greater depth.
CROWDED = 1 << 13
# Shingles of one part of a rough group.
PART_SHINGLES = 1 << 20
SEEDS = mixed(np.arange(1, TREES * LABEL + 1, dtype=np.uint64) * ODD) | np.uint64(1)
SHINGLES_AT_ONCE = 1 << 12


def shingle_set(text: str | None, shingle: int = SHINGLE) -> np.ndarray:
    """Hashes of a text's distinct word shingles, in order."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.unique(gram_hashes(hashes, min(shingle, len(words)))) if words else hashes


def signature(shingles: np.ndarray) -> bytes:
    """One byte for each hash function: the end of its smallest value over the shingles."""
    least = np.full(len(SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), SHINGLES_AT_ONCE):
        part = shingles[at:at + SHINGLES_AT_ONCE, None] * SEEDS
        np.minimum(least, (part ^ (part >> np.uint64(29))).min(0), out=least)
    return mixed(least * ODD).astype(np.uint8).tobytes()


def signed_sets(shingle: int):
    """Map documents (doc_id, text) to (doc_id, n_shingles, digest, signature)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([signature(s) if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "digest", "signature"])
    return run


def joined(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``size`` points the smallest one that it is connected to. ``near`` compares one point with many."""
    label, left = np.arange(size), np.arange(size)
    while len(left):
        first, left = left[0], left[1:]
        frontier = [first]
        while frontier and len(left):
            hit = near(frontier.pop(), left)
            label[left[hit]] = first
            frontier.extend(left[hit].tolist())
            left = left[~hit]
    return label


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows with equal values in their first ``keys`` columns, from sorted batches."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        new = np.zeros(batch.num_rows, bool)
        for v in values:
            new[1:] |= v[1:] != v[:-1]
        new[0] = bool(kept) and any(kept[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py() for k in range(keys))
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if k and kept:
                yield pa.Table.from_batches(kept)
                kept = []
            if b > a:
                kept.append(batch.slice(a, b - a))
    if kept:
        yield pa.Table.from_batches(kept)


def stars(nodes: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    """Links from every connected node to the first one of its group."""
    linked = nodes != nodes[label]
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[label][linked])], ["src", "dst"])


def likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map regions (tree, prefix, node, signature), sorted, to links between classes with similar signatures."""
    for region in sorted_groups(batches, 2):
        if region.num_rows > 1:
            signs = np.frombuffer(b"".join(region["signature"].to_pylist()), np.uint8).reshape(-1, len(SEEDS))
            label = joined(len(signs), lambda k, left: (signs[left] == signs[k]).mean(1) >= LIKELY)
            yield stars(region["node"].to_numpy(), label)


def rough_links(classes: DataFrame) -> DataFrame:
    """Links (src, dst) between classes (node, signature) that meet in a region of a tree and look similar."""
    labels = F.array(*[F.substring("signature", k * LABEL + 1, LABEL) for k in range(TREES)])
    rows = classes.select("node", "signature", F.posexplode(labels).alias("tree", "label"))
    region = ["tree", F.substring("label", 1, DEPTH).alias("prefix")]
    crowded = (rows.select(*region).groupBy("tree", "prefix").count().where(F.col("count") > CROWDED)
               .select("tree", "prefix", F.lit(CROWDED_DEPTH).alias("deep")))
    rows = rows.select("node", "signature", "label", *region).join(crowded, ["tree", "prefix"], "left")
    prefix = F.expr(f"substring(label, 1, coalesce(deep, {DEPTH}))")
    return (rows.select("tree", prefix.alias("prefix"), "node", "signature").repartition("tree", "prefix")
            .sortWithinPartitions("tree", "prefix", "node").mapInArrow(likely_links, "src long, dst long").distinct())


def exact_links(shingle: int, similar: int):
    """Map tiles (component, tile, node, text), sorted, to the links between their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 2):
            if group.num_rows < 2:
                continue
            sets = [shingle_set(t.as_py(), shingle) for t in group["text"]]
            sizes = np.array([len(s) for s in sets])
            known, ids = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.concatenate(([0], np.cumsum(sizes)))
            marked = np.zeros(len(known), bool)

            def near(k: int, left: np.ndarray) -> np.ndarray:
                own = ids[starts[k]:starts[k + 1]]
                marked[own] = True
                # Everything before the first point that is left has been settled.
                shared = np.add.reduceat(marked[ids[starts[left[0]]:]], starts[left[0]:-1] - starts[left[0]], dtype=np.int64)
                marked[own] = False
                shared = shared[left - left[0]]
                return 100 * shared >= similar * (sizes[k] + sizes[left] - shared)
            yield stars(group["node"].to_numpy(), joined(len(sets), near))
    return run


def tiles(members: DataFrame) -> DataFrame:
    """Deal the members (node, component, n_shingles) of large groups to one tile for each pair of parts."""
    parts = (members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts")))
    part = F.pmod(F.xxhash64("node"), "parts")
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                        lambda other: F.least("part", other) * F.col("parts") + F.greatest("part", other))
    return members.join(parts, "component").withColumn("part", part).withColumn("tile", F.explode(pairs)).drop("part", "parts")


def minhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                   similar: int = SIMILAR) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``; ``similar`` is in hundredths.

    ``component_id`` is the smallest id reachable over links, the own one included.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = texts.mapInArrow(signed_sets(shingle), "doc_id long, n_shingles long, digest binary, signature binary").checkpoint()
    classes = (signed.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest")
               .agg(F.min(F.struct("doc_id", "signature", "n_shingles")).alias("c"))
               .select("digest", F.col("c.doc_id").alias("node"), "c.signature", "c.n_shingles").checkpoint())
    rough = connected_components(rough_links(classes))
    # Components list all their nodes but the first.
    rough = rough.unionByName(rough.select(F.col("component").alias("node"), "component").distinct())
    members = tiles(classes.select("node", "n_shingles").join(rough, "node")).select("node", "component", "tile")
    dealt = (texts.join(members, texts["doc_id"] == members["node"]).select("component", "tile", "node", "text")
             .repartition("component", "tile").sortWithinPartitions("component", "tile", "node"))
    components = connected_components(dealt.mapInArrow(exact_links(shingle, similar), "src long, dst long"))
    groups = (classes.join(components, "node", "left")
              .select("digest", F.coalesce("component", "node").alias("component_id")))
    return (signed.join(groups, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep of every group the document with the smallest id, with all its columns."""
    groups = minhash_groups(docs, doc_id, text)
    extra = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__extra_id"))
    return docs.join(extra, docs[doc_id] == F.col("__extra_id"), "left_anti")
