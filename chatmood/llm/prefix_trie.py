"""Prefix trie of conversations: every distinct beginning, who shares it and what sharing saves.

The first ``d`` turns of a conversation are a node at depth ``d``; the root
has none. Conversations that start alike share nodes, so their common turns
need to be stored, tokenised or computed once only.

Turns become ids in positional columns, and one ``ROLLUP`` over these columns
aggregates the prefixes of every length together. Longer conversations go on
in further blocks of the same columns. A block is keyed by the node that the
blocks before it lead to, so equal turns after different beginnings stay apart.

A node is named by 128 bits, the exclusive-or of its turns' hashes, each
salted with its position. The name of a block's first node is then a running
aggregate over earlier blocks, and a parent's name is its child's without the
last turn. Texts are read once and never shuffled.

Sums over subtrees need no walk through the tree. Each node belongs to its
smallest member, a conversation knows what it owns at or below each of its
turns, and a second ``ROLLUP`` adds that up over the members of every node.

Turns are taken by number, those without one first, ties by role and text.
Null roles and texts are empty. Rows without a conversation id form one
conversation. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatmood.llm.turns import conversation_key, numbered
from chatmood.session import checkpoint_root

TURNS_PER_BLOCK = 8
SLOTS = [f"t{k}" for k in range(1, TURNS_PER_BLOCK + 1)]


def mixed(parts: list[Column], lane: str) -> Column:
    """One lane of a node's name: the exclusive-or of its parts."""
    out = F.lit(0).cast("long")
    for part in parts:
        out = out.bitwiseXOR(F.coalesce(part[lane], F.lit(0)))
    return out


def turn_blocks(turns: DataFrame, everyone: DataFrame) -> DataFrame:
    """(conv, block, t1.., n_turns, a, b): the turns of each conversation in positional columns.

    ``n_turns`` counts the turns up to the end of the last block; ``a`` and ``b``
    name the node before the block.
    """
    light = turns.select("conv", "turn", F.xxhash64("role", "text").alias("x"), F.xxhash64("text", F.lit(1), "role").alias("y"),
                         F.length("text").cast("long").alias("chars"))
    at = F.col("position")
    placed = numbered(light, ["turn", "x", "y"]).select(
        "conv", F.floor((at - 1) / TURNS_PER_BLOCK).alias("block"), (at - 1) % TURNS_PER_BLOCK + 1,
        F.struct(F.xxhash64("position", "x", "y").alias("a"), F.xxhash64("y", "position", "x").alias("b"), "chars").alias("t"))
    placed = placed.toDF("conv", "block", "slot", "t")
    rows = (placed.groupBy("conv", "block")
            .agg(*[F.max(F.when(F.col("slot") == k, F.col("t"))).alias(name) for k, name in enumerate(SLOTS, 1)],
                 F.count("*").alias("here")))
    silent = everyone.join(rows.where("block = 0").select("conv"), "conv", "left_anti")
    rows = rows.unionByName(silent.select("conv", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("here")),
                            allowMissingColumns=True)
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("conv")
    lanes = [F.coalesce(F.bit_xor(mixed([F.col(s) for s in SLOTS], lane)).over(before), F.lit(0)).alias(lane)
             for lane in ("a", "b")]
    return rows.select("conv", "block", *SLOTS, F.sum("here").over(after).alias("n_turns"), *lanes)


def rolled_up(rows: DataFrame, values: str) -> DataFrame:
    """One row per node: aggregates ``values`` over its members, its name and its parent's, depth and last text's length."""
    slots = ", ".join(SLOTS)
    groups = rows.sparkSession.sql(f"""
        SELECT block, a, b, {slots}, {TURNS_PER_BLOCK} - bit_count(grouping_id()) AS level, {values}
        FROM {{rows}} GROUP BY block, a, b, ROLLUP({slots})""", rows=rows)
    turns = [F.col(s) for s in SLOTS]
    given = sum(t.isNotNull().cast("int") for t in turns)
    last = F.coalesce(*reversed(turns))
    names = {lane: F.col(lane).bitwiseXOR(mixed(turns, lane)) for lane in ("a", "b")}
    parents = {lane: F.when(F.col("level") > 0, name.bitwiseXOR(last[lane])) for lane, name in names.items()}
    # A prefix longer than its conversation is none, and a later block's empty prefix is the node that it hangs from.
    return (groups.where((given == F.col("level")) & ((F.col("level") > 0) | (F.col("block") == 0)))
            .withColumns({"node_a": names["a"], "node_b": names["b"], "parent_a": parents["a"], "parent_b": parents["b"],
                          "chars": F.coalesce(last["chars"], F.lit(0)), "depth": F.col("block") * TURNS_PER_BLOCK + F.col("level")})
            .drop("a", "b", *SLOTS))


def owned_below(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add to every block what its conversation owns at or below each of its turns: ``s0``.. (saved text) and ``leaf``."""
    levels = range(TURNS_PER_BLOCK + 1)
    saved = (F.col("n_convs") - 1) * F.col("chars")
    own = nodes.groupBy("conv", "block").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("level") == k, saved)), F.lit(0)) for k in levels]).alias("own"),
        F.count_if(F.col("longest") == F.col("depth")).alias("leaf"))
    later = Window.partitionBy("conv").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.aggregate("own", F.lit(0).cast("long"), lambda s, x: s + x), F.lit(0))
    found = rows.join(own, ["conv", "block"], "left").withColumn("later", F.coalesce(F.sum(total).over(later), F.lit(0)))
    below = [F.col("later") + sum(F.coalesce(F.get("own", F.lit(j)), F.lit(0)) for j in levels if j >= k) for k in levels]
    return found.withColumns({**{f"s{k}": below[k] for k in levels},
                              "leaf": F.coalesce(F.sum("leaf").over(Window.partitionBy("conv")), F.lit(0))}).drop("own", "later")


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, from rows sorted by node and id."""
    node, state = None, sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([state.hexdigest()])],
                                          ["node_a", "node_b", "ends_sha256"])
    for batch in batches:
        for a, b, conv in zip(*[c.to_pylist() for c in batch.columns]):
            if (a, b) != node:
                if node is not None:
                    yield row()
                node, state = (a, b), sha256(str(conv).encode())
            else:
                state.update(f",{conv}".encode())
    if node is not None:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row per node: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256).

    ``conv_id`` is the node's smallest member, ``n_convs`` counts its members
    and ``n_leaves`` the childless nodes in its subtree. ``saved_tokens`` is the
    text, in characters, that members after the first need not repeat, over
    the subtree. ``ends_sha256`` is a digest of the ids of the members that end
    at the node. ``conversations`` holds the ids of conversations that may
    have no turns; they are members of the root only.
    """
    checkpoint_root(turns.sparkSession)
    key = conversation_key(conversation).alias("conv")
    clean = turns.select(key, F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                         F.coalesce(text, F.lit("")).alias("text"))
    everyone = (turns if conversations is None else conversations).select(key).distinct()
    rows = turn_blocks(clean, everyone).checkpoint()
    members = "min(conv) AS conv, count(*) AS n_convs"
    nodes = rolled_up(rows, f"{members}, max(n_turns) AS longest")
    sums = ", ".join(f"sum(s{k})" for k in range(TURNS_PER_BLOCK + 1))
    found = rolled_up(owned_below(rows, nodes), f"{members}, array({sums}) AS saved, sum(leaf) AS n_leaves").checkpoint()
    name = ["node_a", "node_b"]
    children = (found.where("depth > 0").groupBy(F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b"))
                .agg(F.count("*").alias("n_children")))
    parents = found.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"),
                           F.col("conv.id").alias("parent_conv_id"))
    slots = [F.col(s) for s in SLOTS]
    last = F.greatest(F.floor((F.col("n_turns") - 1) / TURNS_PER_BLOCK), F.lit(0))
    ends = (rows.where((F.col("block") == last) & F.col("conv.id").isNotNull())
            .select(*[F.col(lane).bitwiseXOR(mixed(slots, lane)).alias(f"node_{lane}") for lane in ("a", "b")], "conv.id")
            .repartition(*name).sortWithinPartitions(*name, "id")
            .mapInArrow(digests, "node_a long, node_b long, ends_sha256 string"))
    return (found.join(children, name, "left").join(ends, name, "left").join(parents, ["parent_a", "parent_b"], "left")
            .select(F.col("conv.id").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    F.get("saved", F.col("level").cast("int")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
